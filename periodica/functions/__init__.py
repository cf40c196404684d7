"""Column functions: parsers, rounding and the JSON record search."""

from periodica.functions.parsing import parse_number, parse_period
from periodica.functions.rounding import growth_pct, round_half_away, safe_ratio

__all__ = ["growth_pct", "parse_number", "parse_period", "round_half_away", "safe_ratio"]
