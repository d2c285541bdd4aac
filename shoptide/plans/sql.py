"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE


def epoch_ms(time_col: str = "event_time") -> str:
    """Build an expression that converts a timestamp to integer epoch milliseconds."""
    return f"(epoch_us({time_col}) // 1000)"


def day(time_col: str = "event_time") -> str:
    """Build an expression that converts a timestamp to its date in UTC+8."""
    return f"CAST(make_timestamp(epoch_us({time_col}) + 8 * 3600000000) AS DATE)"


def tumbling(size: int) -> str:
    """Build the ``window_end`` column for tumbling windows of ``size`` milliseconds."""
    return f"({epoch_ms()} // {size} + 1) * {size} AS window_end"


def sliding(source: str, size: int, slide: int) -> str:
    """Build a subquery that explodes each ``source`` row into one row per sliding ``window_end``."""
    return f"""(
        SELECT *, ({epoch_ms()} // {slide} + unnest(range(1, {size // slide + 1}))) * {slide} AS window_end
        FROM {source} WHERE event_time IS NOT NULL
    )"""


def sliding_counts(source: str, key: str, size: int, slide: int) -> str:
    """Build a query for sliding-window counts per non-null key, as ``key, window_end, cnt``."""
    return f"""
    SELECT {key}, window_end, count(*) AS cnt
    FROM {sliding(source, size, slide)} WHERE {key} IS NOT NULL GROUP BY ALL
    """


def ranking(counts_sql: str, key: str, n: int) -> str:
    """Build a query for the top ``n`` counts per window, as ``window_end, key, cnt, row_num``."""
    return f"""
    SELECT window_end, {key}, cnt,
           row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, {key}) AS row_num
    FROM ({counts_sql}) QUALIFY row_num <= {n}
    """


def views(source: str = "user_behavior") -> str:
    """Build a subquery of page views with a non-null event time."""
    return f"(SELECT * FROM {source} WHERE behavior = 'pv' AND event_time IS NOT NULL)"


def _parse_integer(field_index: int, data_type: str = "BIGINT") -> str:
    field = f"f[{field_index}]"
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS {data_type}) END"


def _parse_epoch_seconds(field_index: int) -> str:
    seconds = _parse_integer(field_index)
    return (
        f"to_timestamp(CASE WHEN {seconds} BETWEEN 1 AND 4102444800 THEN {seconds} END)"
    )


def _parse_log(
    table: str, separator: str, columns: str, incomplete_expr: str, bad_id_expr: str
) -> str:
    return f"""
    SELECT seq, line, {columns},
           CASE WHEN {incomplete_expr} THEN 'too_few_fields' WHEN {bad_id_expr} THEN 'bad_id'
                WHEN event_time IS NULL THEN 'bad_time' END AS reason
    FROM (SELECT *, string_split(line, '{separator}') AS f FROM {table})
    """


_WEB_LOCAL_TIME = "try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')"
_WEB_EVENT_TIME = f"""
    CASE WHEN strftime({_WEB_LOCAL_TIME}, '%d/%m/%Y:%H:%M:%S') = f[4]
          AND year({_WEB_LOCAL_TIME}) BETWEEN 1971 AND 2099 THEN to_timestamp(epoch({_WEB_LOCAL_TIME})) END"""

# One query per raw log, returning every line with its typed fields and a rejection reason if invalid.
PARSED_LOGS = {
    "behavior_lines": _parse_log(
        "behavior_lines",
        ",",
        f"{_parse_integer(1)} AS user_id, {_parse_integer(2)} AS item_id, {_parse_integer(3, 'INT')} AS category_id,"
        f" f[4] AS behavior, {_parse_epoch_seconds(5)} AS event_time",
        "len(f) < 5",
        "user_id IS NULL OR item_id IS NULL OR category_id IS NULL",
    ),
    "access_lines": _parse_log(
        "access_lines",
        " ",
        f"f[1] AS ip, f[2] AS user_id, {_WEB_EVENT_TIME} AS event_time, f[6] AS method, f[7] AS url",
        "len(f) < 7 OR url = ''",
        "false",
    ),
    "ad_click_lines": _parse_log(
        "ad_click_lines",
        ",",
        f"{_parse_integer(1)} AS user_id, {_parse_integer(2)} AS ad_id, f[3] AS province, f[4] AS city,"
        f" {_parse_epoch_seconds(5)} AS event_time",
        "len(f) < 5",
        "user_id IS NULL OR ad_id IS NULL",
    ),
    "order_lines": _parse_log(
        "order_lines",
        ",",
        f"{_parse_integer(1)} AS order_id, f[2] AS event_type, f[3] AS tx_id, {_parse_epoch_seconds(4)} AS event_time",
        "len(f) < 4",
        "order_id IS NULL",
    ),
    "receipt_lines": _parse_log(
        "receipt_lines",
        ",",
        f"f[1] AS tx_id, f[2] AS pay_channel, {_parse_epoch_seconds(3)} AS event_time",
        "len(f) < 3",
        "false",
    ),
}


def valid_events(log_name: str) -> str:
    """Build a subquery of the events parsed from a raw log's valid lines."""
    return f"(SELECT * EXCLUDE (line, reason) FROM ({PARSED_LOGS[log_name]}) WHERE reason IS NULL)"


def numbered_clicks(source: str = "ad_clicks", per: str = "user_id, day") -> str:
    """Build a subquery that adds ``day``, ``click_no`` and the partition's ``total`` to each click."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {per} ORDER BY event_time, seq) AS click_no,
               count(*) OVER (PARTITION BY {per}) AS total
        FROM (SELECT *, {day()} AS day FROM {source})
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    )"""


def order_creations(source: str = "order_events") -> str:
    """Build a subquery of create events with ``paid_at`` and ``paid_tx`` from the first on-time payment."""
    return f"""(
        SELECT c.seq, c.order_id, c.event_time, p.event_time AS paid_at, p.tx_id AS paid_tx
        FROM {source} c LEFT JOIN (SELECT * FROM {source} WHERE event_type = 'pay') p
          ON p.order_id = c.order_id
         AND (p.event_time > c.event_time OR (p.event_time = c.event_time AND p.seq > c.seq))
         AND epoch_us(p.event_time) - epoch_us(c.event_time) < 900000000
        WHERE c.event_type = 'create' AND c.order_id IS NOT NULL AND c.event_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY p.event_time, p.seq) = 1
    )"""
