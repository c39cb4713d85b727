"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference queries are deliberately simple, using windows over entire keys and pairwise joins.
They share no code or constants with the Spark jobs, so each implementation validates the other.
"""

PATH = "regexp_extract(endpoint, '^[^?#]*')"
IS_SEARCH = "coalesce(contains(endpoint, '/store/search?name='), false)"
IS_CHECKOUT = "coalesce(contains(endpoint, '/store/checkout'), false)"
IS_VIEW = f"coalesce({PATH} = '/images/product', false)"
IS_LOGIN = f"coalesce({PATH} = '/auth/login', false)"
IS_SUCCESS = "coalesce(response_code BETWEEN 200 AND 299, false)"
IS_SERVER_ERROR = "coalesce(response_code BETWEEN 500 AND 599, false)"
KEYWORD = f"CASE WHEN {IS_SEARCH} THEN nullif(split_part(endpoint, '=', 2), '') END"
IS_LATE = "arrived_at >= date_trunc('minute', event_time) + INTERVAL 180 SECOND"

METRIC_NAMES_SQL = "('requests', 'countries', 'browsers', 'os', 'searches', 'orders')"
CHARTED_CODES = "['500', '404', '403', '200']"
CHARTED_KEYWORDS = (
    "['boots', 'jacket', 'beanie', 'pants', 'dresses', 'suits', 'hoodies', 'shirts']"
)

FEED_NAMES = """(VALUES
    ('requests', 'requests_count_data'), ('searches', 'search_data'), ('os', 'os_data'),
    ('countries', 'country_data'), ('browsers', 'browser_data'), ('orders', 'order_data')
) feeds (metric, feed)"""

AS_OF = "(SELECT max(stamped_at) + INTERVAL 1 SECOND FROM stored_counters)"

VALID_WRITES = f"""(
    SELECT * FROM counter_writes
    WHERE metric IN {METRIC_NAMES_SQL} AND counter_key <> '' AND stamped_at IS NOT NULL AND hits >= 0
)"""

# Split a hex-encoded payload into the longest valid UTF-8 sequence prefixes, or else single bytes.
_UTF8_CONTINUATION_BYTE = "(?:[89AB].)"
_UTF8_SEQUENCES = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}?"
    f"|(?:F0[9AB].|F[123]{_UTF8_CONTINUATION_BYTE}|F48.){_UTF8_CONTINUATION_BYTE}{{0,2}}|.."
)
MESSAGE_LINES = f"""(
    SELECT *, coalesce(try(decode(payload)), array_to_string([
        coalesce(try(decode(unhex(piece))), chr(65533))
        FOR piece IN regexp_extract_all(hex(payload), '{_UTF8_SEQUENCES}')
    ], '')) AS raw_line
    FROM log_messages
)"""

_SPACE = r"\t\n\x0B\f\r "
_TOKEN = f"([^{_SPACE}]+)"
_LINE = (
    rf'^{_TOKEN} {_TOKEN} {_TOKEN} {_TOKEN} \[([^\]]*)\] "{_TOKEN}(?: {_TOKEN})?(?: {_TOKEN})?" '
    rf'([0-9]{{3}}|-) ([0-9]+|-)(?: "?([^"]*)"?(?: "[^"]*")?)?[{_SPACE}]?$'
)
_TIME = r"\d\d/[A-Z][a-z][a-z]/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]\d\d[0-5]\d"


def url_parameter_sql(name: str) -> str:
    """Return SQL that extracts the query parameter ``name`` from ``endpoint``."""
    return f"nullif(regexp_extract(endpoint, '[?&]{name}=([^&#]*)', 1), '')"


def family(rule_kind: str) -> str:
    """Return SQL that looks up the family of ``user_agent`` in the rule table."""
    return f"""coalesce((
        SELECT arg_min(family_name, rule_id) FROM agent_rules
        WHERE rule_kind = '{rule_kind}' AND try(regexp_matches(coalesce(user_agent, ''), agent_pattern))
    ), 'Other')"""


def parse_lines_sql(relation: str) -> str:
    """Return SQL that parses ``raw_line`` in ``relation``, adding its fields and ``parse_error``."""
    return f"""(
    SELECT * EXCLUDE (part, zone),
        part.country AS country_code, part.host AS host, part.client AS client_id,
        part.login AS auth_user, part.verb AS http_method, nullif(part.url, '') AS endpoint,
        nullif(part.version, '') AS protocol, part.agent AS user_agent,
        local_time - to_minutes(zone // 100 * 60 + zone % 100) AS event_time,
        try_cast(nullif(part.code, '-') AS INTEGER) AS response_code,
        CASE WHEN part.size = '-' THEN 0 ELSE try_cast(part.size AS BIGINT) END AS content_size,
        CASE WHEN coalesce(part.host, '') = '' THEN 'no_match'
             WHEN local_time IS NULL THEN 'bad_time'
             WHEN response_code IS NULL THEN 'bad_status'
             WHEN content_size IS NULL THEN 'bad_size' END AS parse_error
    FROM (
        SELECT *,
            regexp_extract(raw_line, '{_LINE}', [
                'country', 'host', 'client', 'login', 'clock', 'verb', 'url', 'version', 'code',
                'size', 'agent']) AS part,
            try_cast(part['clock'][22:] AS SMALLINT)::INTEGER AS zone,
            CASE WHEN regexp_full_match(part['clock'], '{_TIME}') AND abs(zone) <= 1800
                 THEN try_strptime(part['clock'][:20], '%d/%b/%Y:%H:%M:%S') END AS local_time
        FROM {relation}
    )
)"""


def explode_metrics_sql(relation: str, time_column: str) -> str:
    """Return SQL that explodes each log record into one row per counter it increments.

    ``stamped_at`` is the end of the one-minute window containing ``time_column``.
    """
    return f"""(
    SELECT *, date_trunc('minute', {time_column}) + INTERVAL 1 MINUTE AS stamped_at
    FROM (
        SELECT *,
            unnest(['requests', 'countries', 'browsers', 'os', 'searches', 'orders']) AS metric,
            unnest([
                response_code::VARCHAR, country_code, {family("browser")}, {family("os")},
                {KEYWORD}, CASE WHEN {IS_CHECKOUT} THEN '0' END]) AS counter_key
        FROM {relation}
    )
    WHERE counter_key IS NOT NULL
)"""


def sessions(relation: str) -> str:
    """Return SQL that sessionizes requests, adding per-host ``session`` and row number ``turn``."""
    return f"""(
    SELECT *, sum(opens) OVER (PARTITION BY host ORDER BY turn) AS session
    FROM (
        SELECT *, row_number() OVER by_host AS turn,
            coalesce(event_time > lag(event_time) OVER by_host + INTERVAL 1800 SECOND, true)::INT
                AS opens
        FROM {relation}
        WINDOW by_host AS (PARTITION BY host ORDER BY event_time, request_id)
    )
)"""


def poll_snapshots_sql(counters: str) -> str:
    """Return SQL for each key's latest unexpired counter at every poll, with a ``fresh`` flag."""
    return f"""(
    WITH history AS {counters},
    polls AS (
        SELECT DISTINCT metric, counter_key,
            date_trunc('minute', stamped_at) + to_seconds(60 * unnest(range(62)) + 1) AS as_of
        FROM history
    )
    SELECT polls.*, stamped_at, hits, stamped_at >= as_of - INTERVAL 60 SECOND AS fresh
    FROM polls ASOF JOIN history
        ON polls.metric = history.metric AND polls.counter_key = history.counter_key
        AND as_of >= stamped_at
    WHERE stamped_at > as_of - INTERVAL 3600 SECOND
)"""


def percentage_sql(total: str) -> str:
    """Return SQL for ``hits`` as a percentage of ``total``, rounded half up to one decimal."""
    return f"((2000 * hits::HUGEINT + {total}) // nullif(2 * {total}, 0))::DOUBLE / 10"


DEDUPLICATED_REQUESTS = f"""(
    SELECT *, {PATH} AS path, {IS_SEARCH} AS is_search, {IS_VIEW} AS is_view,
        {IS_LOGIN} AS is_login, {IS_CHECKOUT} AS is_checkout, {KEYWORD} AS keyword,
        {url_parameter_sql("itemId")} AS item_id, {url_parameter_sql("userId")} AS user_id
    FROM (SELECT DISTINCT * FROM web_requests)
)"""
DEDUPLICATED_PAGE_REQUESTS = (
    f"(SELECT * FROM {DEDUPLICATED_REQUESTS} WHERE endpoint IS NOT NULL)"
)
VALID_MESSAGES = (
    f"(SELECT * FROM {parse_lines_sql(MESSAGE_LINES)} WHERE parse_error IS NULL)"
)
