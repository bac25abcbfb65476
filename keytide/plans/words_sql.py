"""DuckDB SQL equivalents of the word queries that have exact results."""

from keytide.plans.shared_sql import UTC_DATE

_LINES = "(SELECT DISTINCT * FROM text_lines WHERE record_value IS NOT NULL)"
_ALL_WORDS = "string_split(lower(record_value), ' ')"
_TRIMMED_WORDS = "if(regexp_full_match(record_value, ' +'), [], string_split(lower(rtrim(record_value, ' ')), ' '))"


def _count_updates_sql(words_expr: str) -> str:
    return f"""
        SELECT log_offset, word_pos, word,
               row_number() OVER (PARTITION BY word ORDER BY log_offset, word_pos) AS running_count
        FROM (SELECT log_offset, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS word_pos, unnest(words) AS word
              FROM (SELECT log_offset, {words_expr} AS words FROM {_LINES}))"""


WORD_COUNT_JOB = _count_updates_sql(_TRIMMED_WORDS)

WORD_COUNT_KEEP_TRAILING_JOB = _count_updates_sql(_ALL_WORDS)

STREAM_WORD_COUNT_TABLE = f"SELECT word, max(running_count) AS word_count FROM ({WORD_COUNT_JOB}) GROUP BY word"

WORD_COUNT_CORPUS = """
    SELECT word, count(*) AS word_count
    FROM (SELECT unnest(string_split(lower(text), ' ')) AS word FROM documents)
    GROUP BY word"""

DAILY_WORD_COUNTS = f"""
    SELECT event_date, word, count(*) AS word_count
    FROM (SELECT {UTC_DATE} AS event_date, unnest({_ALL_WORDS}) AS word FROM {_LINES})
    WHERE word <> ''
    GROUP BY ALL"""

WORD_DAILY_TOP = f"""
    SELECT event_date,
           CAST(row_number() OVER (PARTITION BY event_date ORDER BY word_count DESC, word) AS INTEGER) AS word_rank,
           word, word_count
    FROM ({DAILY_WORD_COUNTS})
    QUALIFY word_rank <= 20"""
