"""Shared SQL fragments for the DuckDB reference queries that tests compare each package's results against."""

VALID_PERIOD_PREDICATE = "regexp_full_match(periode, '[0-9]{4}-(0[1-9]|1[0-2])')"


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL to divide and round half away from zero, using integers because DuckDB divides decimals as doubles."""
    dividend, divisor = (
        f"(({value})::DECIMAL(32,4) * 10000)::HUGEINT"
        for value in (numerator, denominator)
    )
    quotient = f"(2 * {10**scale} * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    signed_quotient = (
        f"(sign({dividend}) * sign({divisor}) * ({quotient}))::DECIMAL(30,0)"
    )
    return f"({signed_quotient} * {10**-scale:.{scale}f})::DECIMAL(28,{scale})"


def percent(part: str, total: str) -> str:
    return rounded_ratio(f"({part}) * 100", total, 2)


def area_sum(value: str) -> str:
    return f"coalesce(sum({value}), 0)::DECIMAL(28,4)"


def money_sum(value: str) -> str:
    return f"coalesce(sum({value}), 0)::DECIMAL(28,2)"
