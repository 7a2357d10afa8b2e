"""SQL snippets shared by the reference SQL that the tests run in DuckDB."""


def clock_sql(ms: str) -> str:
    """DuckDB expression for the wrapped clock text of ``ms``."""
    w = f"((({ms}) % 86400000 + 86400000) % 86400000)"
    c = f"(((((3 * {w} + 5) // 10) * 10 + 1) // 3) % 86400000)"
    return (f"CASE WHEN ({ms}) IS NULL THEN NULL ELSE printf('%02d:%02d:%02d:%03d', "
            f"{c} // 3600000, ({c} // 60000) % 60, ({c} // 1000) % 60, {c} % 1000) END")


def valid_lap_sql(alias: str = "") -> str:
    """DuckDB predicate: timed, not DSQ, and splits consistent when present."""
    p = f"{alias}." if alias else ""
    return (f"({p}laptime_ms IS NOT NULL "
            f"AND coalesce(upper(rtrim({p}lap_info)) <> 'DSQ', true) "
            f"AND coalesce(abs({p}laptime_ms - ({p}split1_ms + {p}split2_ms + {p}split3_ms)) <= 6, true))")


def share_sql(part: str, total: str) -> str:
    """DuckDB expression for a percentage rounded half up to two decimals."""
    return f"CAST(((20000 * ({part}) + ({total})) // (2 * ({total}))) / 100.0 AS DECIMAL(15, 2))"
