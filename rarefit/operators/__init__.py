"""Table-agnostic DataFrame operators for preprocessing, sampling, evaluation and model explanation."""
