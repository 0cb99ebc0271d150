"""DuckDB reference query for the coefficient ranking job."""

RANKED_COEFFICIENTS = """
SELECT model_id, feature, weight AS coefficient,
    row_number() OVER (PARTITION BY model_id ORDER BY isnan(weight), weight DESC, feature)::INT AS rank_no
FROM model_terms
"""
