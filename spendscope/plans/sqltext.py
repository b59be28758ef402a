"""Small builders for the DuckDB statements kept beside the jobs."""

# Leading or trailing Unicode white space, as an RE2 class.
EDGE_SPACE_RE2 = r"^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$"


def norm(col: str) -> str:
    """Trim Unicode white space at both ends and lower-case."""
    return f"lower(regexp_replace({col}, '{EDGE_SPACE_RE2}', '', 'g'))"


def r(expr: str, places: int) -> str:
    """Half-even rounding at ``places`` decimals of a double."""
    return f"(round_even(({expr}) * 1e{places}, 0) / 1e{places})"


def fixed(expr: str, scale: int) -> str:
    """A value as a BIGINT of units of 10^-scale."""
    return f"CAST(round_even(({expr}) * 1e{scale}, 0) AS BIGINT)"


def mean_half_even(s: str, n: str, scale: int, places: int) -> str:
    """Exact mean of fixed-point sum ``s`` over count ``n`` rounded half-even."""
    if places >= scale:
        num, den = f"(({s}) * {10 ** (places - scale)})", f"({n})"
    else:
        num, den = f"({s})", f"(({n}) * {10 ** (scale - places)})"
    # the sums are of clamped, non-negative values, so % and // are exact
    rem = f"(({num}) % ({den}))"
    q = f"(({num}) // ({den}))"
    return (
        f"(CASE WHEN ({n}) > 0 THEN (CASE WHEN 2 * {rem} > ({den}) THEN {q} + 1 "
        f"WHEN 2 * {rem} = ({den}) AND {q} % 2 = 1 THEN {q} + 1 ELSE {q} END) / 1e{places} END)"
    )
