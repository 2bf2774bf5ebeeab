"""Column expressions: degree days, demand curves, zone labels, rounding and code tests."""

from daycarbon.functions.columns import (
    cooling_degree_days,
    department,
    heating_degree_days,
    hour_of,
    in_departments,
    literal_piecewise_curve,
    literal_polynomial,
    matches_any_zone,
    ntz,
    piecewise_curve,
    polynomial,
    positive_ratio,
    round_half_away,
    round_half_even,
    safe_ratio,
    weekday_name,
    weekday_number,
    year_start,
    zone_from_label,
)
