"""Word jobs over text lines: tokens, counts, running counts, windows and sessions.

Tokens split each line on the single space character, as the JVM's ``String.split(" ")`` does:
trailing empty tokens are dropped, leading and inner ones kept; case, punctuation and Unicode
code points are kept. Arrival order is ``line_id``, then the token position; processing time is
the line's ``arrived`` time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.operators import aggregates, text, windows
from emberflow.operators.running import running_count
from emberflow.plans.scan import DEFAULT_ROWS_PER_CHUNK, Chunking
from emberflow.sinks.console import print_rows
from emberflow.sources import tables
from emberflow.sources.files import read_lines

# DuckDB: tokens of text_lines with line_id, arrived and 0-based position.
TOKENS_CTE = (
    "t AS (SELECT line_id, arrived, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' "
    "THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(value, ' '), ' ') END AS toks FROM text_lines), "
    "tok AS (SELECT line_id, arrived, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, "
    "unnest(toks) AS word FROM t)")


def _tokens(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    return text.tokenize(tables.text_lines(spark, data_dir), keep)


def _chunking(spark: SparkSession, data_dir: str, rows_per_chunk: int) -> Chunking:
    """Chunks of ``line_id`` sized by an estimate of the tokens (a line's bytes / 4, at least 1),
    which reads two columns and splits nothing."""
    lines = tables.text_lines(spark, data_dir)
    weight = F.greatest(F.lit(1), (F.octet_length("value") / 4).cast("long"))
    return Chunking.measure(lines, "line_id", rows_per_chunk, weight=weight)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split into words, one row per token."""
    return _tokens(spark, data_dir, ["line_id"]).select("line_id", "pos", "word")


TOKENIZE_SQL = f"WITH {TOKENS_CTE} SELECT line_id, pos, word FROM tok"


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word occurs across all lines."""
    return text.word_count(_tokens(spark, data_dir, []))


WORD_COUNT_SQL = f"WITH {TOKENS_CTE} SELECT word, count(*) AS ct FROM tok GROUP BY word"


def word_count_of_files(spark: SparkSession, folder: str) -> DataFrame:
    """How often each word occurs across all lines of all text files in a folder."""
    return text.word_count(text.tokenize(read_lines(spark, folder), []))


def running_word_count(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per token, in arrival order: how many times its word has arrived so far."""
    words = _tokens(spark, data_dir, ["line_id"])
    out = running_count(words, _chunking(spark, data_dir, rows_per_chunk), ["word"], ["line_id", "pos"], name="ct")
    return out.select("line_id", "pos", "word", "ct")


RUNNING_WORD_COUNT_SQL = (f"WITH {TOKENS_CTE} SELECT line_id, pos, word, row_number() OVER (PARTITION BY word "
                          "ORDER BY line_id, pos) AS ct FROM tok")


def socket_word_count(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Running word counts as printed by the socket job, with lines taken in arrival order.

    The live form reads a socket (:func:`emberflow.streaming.jobs.socket_word_count`); this form
    replays the stored lines as the socket's peer would have sent them.
    """
    return running_word_count(spark, data_dir, rows_per_chunk).select("line_id", "pos", "word", "ct")


def distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word once, at its first occurrence."""
    return aggregates.first_occurrence(_tokens(spark, data_dir, ["line_id"]), "word", ["line_id", "pos"])


DISTINCT_WORDS_SQL = (f"WITH {TOKENS_CTE} SELECT word, line_id, pos FROM tok QUALIFY row_number() OVER "
                      "(PARTITION BY word ORDER BY line_id, pos) = 1")


def count_window_sliding(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """On every second occurrence of a word, how many of its last five occurrences exist."""
    words = _tokens(spark, data_dir, ["line_id"])
    out = windows.count_windows(words, _chunking(spark, data_dir, rows_per_chunk), "word", ["line_id", "pos"], 5, 2)
    return out.select("word", "line_id", "pos", "ct")


_NUMBERED = "n AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS n FROM tok)"
COUNT_WINDOW_SLIDING_SQL = (f"WITH {TOKENS_CTE}, {_NUMBERED} SELECT word, line_id, pos, least(n, 5) AS ct FROM n "
                            "WHERE n % 2 = 0")


def count_window_tumbling(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each word counted in consecutive groups of five occurrences; a partial group never fires."""
    words = _tokens(spark, data_dir, ["line_id"])
    out = windows.count_windows(words, _chunking(spark, data_dir, rows_per_chunk), "word", ["line_id", "pos"], 5)
    return out.select("word", "line_id", "pos", "ct")


COUNT_WINDOW_TUMBLING_SQL = (f"WITH {TOKENS_CTE}, {_NUMBERED} SELECT word, line_id, pos, CAST(5 AS BIGINT) AS ct "
                             "FROM n WHERE n % 5 = 0")


def tumbling_count_proc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word counted per 5-second window of processing time."""
    return windows.time_window_counts(_tokens(spark, data_dir, ["arrived"]), "word", "arrived", "5 seconds")


def _start(step_us: int) -> str:
    return f"arrived - to_microseconds(epoch_us(arrived) % {step_us})"


TUMBLING_COUNT_PROC_SQL = (f"WITH {TOKENS_CTE}, x AS (SELECT word, {_start(5_000_000)} AS s FROM tok) "
                           "SELECT word, s AS window_start, s + INTERVAL 5 SECOND AS window_end, count(*) AS ct "
                           "FROM x GROUP BY word, s")


def sliding_count_proc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word counted in 30-second processing-time windows that start every 5 seconds."""
    return windows.time_window_counts(_tokens(spark, data_dir, ["arrived"]), "word", "arrived",
                                      "30 seconds", "5 seconds")


_SLIDES = (f"x AS (SELECT word, {_start(5_000_000)} - to_seconds(5 * unnest(range(6))) AS s FROM tok)")
SLIDING_COUNT_PROC_SQL = (f"WITH {TOKENS_CTE}, {_SLIDES} SELECT word, s AS window_start, "
                          "s + INTERVAL 30 SECOND AS window_end, count(*) AS ct FROM x GROUP BY word, s")


def session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word counted per processing-time session that ends after 5 seconds without it."""
    return windows.session_counts(_tokens(spark, data_dir, ["arrived"]), "word", "arrived", 5)


SESSION_COUNT_SQL = (
    f"WITH {TOKENS_CTE}, g AS (SELECT word, arrived, CASE WHEN epoch_us(arrived) - lag(epoch_us(arrived)) OVER "
    "(PARTITION BY word ORDER BY arrived) > 5000000 THEN 1 ELSE 0 END AS nb FROM tok), "
    "s AS (SELECT word, arrived, sum(nb) OVER (PARTITION BY word ORDER BY arrived RANGE UNBOUNDED PRECEDING) AS sid "
    "FROM g) SELECT word, min(arrived) AS session_start, max(arrived) + INTERVAL 5 SECOND AS session_end, "
    "count(*) AS ct FROM s GROUP BY word, sid")


def tumbling_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """A whole-window function (the row count) per word and 5-second window, without the word."""
    return windows.window_apply(_tokens(spark, data_dir, ["arrived"]), "word", "arrived", "5 seconds",
                                agg=F.count(F.lit(1)))


TUMBLING_APPLY_SQL = (f"WITH {TOKENS_CTE}, x AS (SELECT word, {_start(5_000_000)} AS s FROM tok) "
                      "SELECT s AS window_start, s + INTERVAL 5 SECOND AS window_end, count(*) AS ct "
                      "FROM x GROUP BY word, s")


def sliding_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole-window count over 30-second windows every 5 seconds, without the word."""
    return windows.window_apply(_tokens(spark, data_dir, ["arrived"]), "word", "arrived", "30 seconds", "5 seconds")


SLIDING_APPLY_SQL = (f"WITH {TOKENS_CTE}, {_SLIDES} SELECT s AS window_start, s + INTERVAL 30 SECOND AS window_end, "
                     "count(*) AS ct FROM x GROUP BY word, s")


def text_file_report(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                     printed: bool = False) -> DataFrame:
    """Lines, tokens, different words and most frequent word of every file, and the file it copies."""
    report = text.file_report(tables.text_lines(spark, data_dir), _chunking(spark, data_dir, rows_per_chunk))
    if printed:
        print_rows(report)
    return report


TEXT_FILE_REPORT_SQL = (
    f"WITH {TOKENS_CTE}, c AS (SELECT path, word, count(*) AS ct FROM tok JOIN text_lines USING (line_id) GROUP BY ALL), "
    "g AS (SELECT path, CAST(sum(ct) AS BIGINT) AS tokens, count(*) AS words, first(word ORDER BY ct DESC, word) AS top_word, "
    "max(ct) AS top_ct FROM c GROUP BY path), f AS (SELECT path, count(*) AS lines, min(line_id) AS f, "
    "list(value ORDER BY line_id) AS content FROM text_lines GROUP BY path), "
    "o AS (SELECT *, first_value(path) OVER (PARTITION BY content ORDER BY f) AS original FROM f) "
    "SELECT path, lines, coalesce(tokens, 0) AS tokens, coalesce(words, 0) AS words, top_word, coalesce(top_ct, 0) AS top_ct, "
    "CASE WHEN original <> path THEN original END AS copy_of FROM o LEFT JOIN g USING (path)")
