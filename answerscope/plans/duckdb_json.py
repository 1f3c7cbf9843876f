"""DuckDB SQL fragments for topic payloads, used by the DuckDB statements that test the jobs.

They restate the typing rules of ``answerscope.functions.payload`` in DuckDB:
an integer is a JSON number without fraction, ids also accept a string of
digits, and every fragment is only evaluated for rows whose payload is a
JSON object (guarded by ``CASE`` so malformed text never reaches
``json_type``).
"""

from __future__ import annotations


def records(table: str) -> str:
    """Distinct records of a topic table with an ``is_obj`` flag."""
    return (
        f"(SELECT topic_partition, msg_offset, created_at, payload, "
        f"coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_obj "
        f"FROM (SELECT DISTINCT topic_partition, msg_offset, created_at, payload FROM {table}))"
    )


def jtype(key: str) -> str:
    return f"(CASE WHEN is_obj THEN json_type(payload, '$.{key}') END)"


def jint(key: str, sql_type: str = "INTEGER") -> str:
    return (f"(CASE WHEN {jtype(key)} IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(payload, '$.{key}') AS {sql_type}) END)")


def jstr(key: str) -> str:
    return f"(CASE WHEN {jtype(key)} = 'VARCHAR' THEN json_extract_string(payload, '$.{key}') END)"


def jnum(key: str) -> str:
    return (f"(CASE WHEN {jtype(key)} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(payload, '$.{key}') AS DOUBLE) END)")


def jid(key: str = "id") -> str:
    s = jstr(key)
    return (f"coalesce({jint(key, 'BIGINT')}, "
            f"CASE WHEN regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)")


def jhas(key: str) -> str:
    return f"({jtype(key)} IS NOT NULL)"


def jpresent(key: str) -> str:
    return f"({jtype(key)} IS NOT NULL AND {jtype(key)} <> 'NULL')"


def strip(expr: str) -> str:
    ws = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
    return f"regexp_replace({expr}, '^{ws}+|{ws}+$', '', 'g')"


def loose(expr: str) -> str:
    ws = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
    return f"regexp_replace({strip(f'lower({expr})')}, '{ws}+', ' ', 'g')"


def utc_day(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


def utc_hour(expr: str) -> str:
    return f"timezone('UTC', date_trunc('hour', timezone('UTC', {expr})))"


def score_ctes(pairs: str, keys: list[str]) -> str:
    """CTEs ending in ``scored(<keys>, cosine, jaccard, length_ratio, score)`` for ``pairs(<keys>, a, b)``.

    The cosine is computed term by term from TF-IDF weights fitted on each
    pair (``idf = ln(3 / (1 + d)) + 1``), the Jaccard from the sets of
    adjacent white-space-split word pairs; ``a`` is the reference text.
    """
    ws = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
    term = r"[\p{L}\p{N}_]{2,}"
    k = ", ".join(keys)
    on = " AND ".join(f"c.{x} IS NOT DISTINCT FROM s.{x}" for x in keys)
    return f"""
st AS (SELECT {k}, {strip('a')} AS sa, {strip('b')} AS sb FROM {pairs}),
terms AS (
  SELECT {k}, 0 AS side, unnest(regexp_extract_all(lower(sa), '{term}')) AS t FROM st WHERE sa IS NOT NULL
  UNION ALL
  SELECT {k}, 1 AS side, unnest(regexp_extract_all(lower(sb), '{term}')) AS t FROM st WHERE sb IS NOT NULL
),
tc AS (
  SELECT {k}, t, count(*) FILTER (WHERE side = 0) AS x, count(*) FILTER (WHERE side = 1) AS y
  FROM terms GROUP BY {k}, t
),
tw AS (
  SELECT {k}, x, y,
         x * (ln(3.0 / (1 + CAST(x > 0 AS INTEGER) + CAST(y > 0 AS INTEGER))) + 1) AS wa,
         y * (ln(3.0 / (1 + CAST(x > 0 AS INTEGER) + CAST(y > 0 AS INTEGER))) + 1) AS wb
  FROM tc
),
cosines AS (
  SELECT {k}, sum(x) AS na, sum(y) AS nb,
         CASE WHEN sum(wa * wa) > 0 AND sum(wb * wb) > 0
              THEN sum(wa * wb) / sqrt(sum(wa * wa) * sum(wb * wb)) ELSE 0.0 END AS cosine
  FROM tw GROUP BY {k}
),
words AS (
  SELECT {k}, sa, sb,
         CASE WHEN length(sa) = 0 THEN [] ELSE regexp_split_to_array(sa, '{ws}+') END AS wa,
         CASE WHEN length(sb) = 0 THEN [] ELSE regexp_split_to_array(sb, '{ws}+') END AS wb
  FROM st
),
bigrams AS (
  SELECT {k}, sa, sb,
         list_distinct(list_transform(range(1, len(wa)), lambda i: wa[i] || ' ' || wa[i + 1])) AS ba,
         list_distinct(list_transform(range(1, len(wb)), lambda i: wb[i] || ' ' || wb[i + 1])) AS bb
  FROM words
),
parts AS (
  SELECT s.*, coalesce(c.na, 0) AS na, coalesce(c.nb, 0) AS nb, coalesce(c.cosine, 0.0) AS cos_raw,
         CASE WHEN len(list_distinct(list_concat(ba, bb))) = 0 THEN 1.0
              ELSE len(list_intersect(ba, bb)) / len(list_distinct(list_concat(ba, bb))) END AS jac_raw,
         CASE WHEN greatest(length(sa), length(sb)) > 0
              THEN least(length(sa), length(sb)) / greatest(length(sa), length(sb)) END AS len_raw,
         sa IS NOT NULL AND sb IS NOT NULL AND length(sa) > 0 AND length(sb) > 0
           AND (coalesce(c.na, 0) > 0 OR coalesce(c.nb, 0) > 0) AS valid
  FROM bigrams s LEFT JOIN cosines c ON {on}
),
scored AS (
  SELECT {k},
         CASE WHEN valid THEN cos_raw ELSE 0.0 END AS cosine,
         CASE WHEN valid THEN jac_raw ELSE 0.0 END AS jaccard,
         CASE WHEN valid THEN len_raw ELSE 0.0 END AS length_ratio,
         CASE WHEN valid THEN (cos_raw + jac_raw + len_raw) / 3 ELSE 0.0 END AS score
  FROM parts
)"""
