from rarefit.cli import main

main()
