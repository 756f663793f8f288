"""Word count jobs over the raw text corpus (``corpus_lines``: source, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.text import space_tokens, whitespace_tokens
from linkrank.operators import graph as G
from linkrank.operators import phrases as P
from linkrank.operators import wordcount as W
from linkrank.operators.ordering import with_positions_in_groups
from linkrank.operators.pagerank import reliable_checkpoint
from linkrank.operators.sketches import approx_distinct, heavy_hitters
from linkrank.session import fresh_path
from linkrank.sources.tables import corpus_lines
from linkrank.sources.text import pair_line, read_lines, tsv_line, write_lines


def word_count_whitespace(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Occurrences of each whitespace-separated token; writes ``word TAB count`` lines in binary word order."""
    counts = reliable_checkpoint(W.word_counts(corpus_lines(spark, data_dir), "whitespace"))
    write_lines(counts.orderBy("word"), out_path or fresh_path(spark, "word-count"), tsv_line(F.col("word"), F.col("count").cast("string")))
    return counts


def word_count_space(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Occurrences of each single-space token (empty token included); writes ``(word,count)`` lines."""
    counts = reliable_checkpoint(W.word_counts(corpus_lines(spark, data_dir), "space"))
    write_lines(counts, out_path or fresh_path(spark, "word-count-space"), pair_line(F.col("word"), F.col("count").cast("string")))
    return counts


def word_count_of_files(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Occurrences of each single-space token in a folder of text files; writes ``(word,count)`` lines."""
    lines = read_lines(spark, folder).withColumnRenamed("value", "line")
    counts = reliable_checkpoint(W.word_counts(lines, "space"))
    write_lines(counts, out_path or fresh_path(spark, "word-count-files"), pair_line(F.col("word"), F.col("count").cast("string")))
    return counts


def word_count_sharded(spark: SparkSession, data_dir: str, shards: int = 4, out_path: str | None = None) -> DataFrame:
    """Whitespace counts in ``shards`` output files, one per shard, each sorted by word."""
    counts = W.word_counts(corpus_lines(spark, data_dir), "whitespace").withColumn("shard", W.shard_of(F.col("word"), shards))
    placed = reliable_checkpoint(with_positions_in_groups(counts, "shard", [F.col("word").asc()], "rank_in_shard"))
    (
        placed.repartitionByRange(shards, "shard")
        .sortWithinPartitions("shard", "word")
        .select("shard", tsv_line(F.col("word"), F.col("count").cast("string")).alias("value"))
        .write.partitionBy("shard")
        .text(out_path or fresh_path(spark, "word-count-shards"))
    )
    return placed.select("shard", "word", "count", "rank_in_shard")


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whitespace token with its file, line and 1-based position."""
    return W.token_table(corpus_lines(spark, data_dir), "whitespace")


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every single-space token (empty ones included) with its file, line and position."""
    return W.token_table(corpus_lines(spark, data_dir), "space")


def corpus_word_index(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Files in which each whitespace token occurs, with line numbers and occurrences.

    Written as a table in word order, so that looking a word up reads few files of it.
    """
    path = out_path or fresh_path(spark, "word-index")
    W.word_index(corpus_lines(spark, data_dir)).orderBy("word", "source").write.parquet(path)
    return spark.read.parquet(path)


def typical_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words that belong together, such as names and set phrases."""
    return P.typical_pairs(corpus_lines(spark, data_dir))


def tokenizer_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose single-space and whitespace token lists differ."""
    lines = corpus_lines(spark, data_dir).select(
        "source", "line_no", space_tokens(F.col("line")).alias("space_tokens"), whitespace_tokens(F.col("line")).alias("whitespace_tokens")
    )
    return lines.where(F.col("space_tokens") != F.col("whitespace_tokens")).dropDuplicates(["source", "line_no"])


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent whitespace tokens, ties broken by binary word order."""
    order = [F.col("count").desc(), F.col("word").asc()]
    top = W.word_counts(corpus_lines(spark, data_dir), "whitespace").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "word", "count")


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, tokens and distinct words under both tokenizers, as one row."""
    lines = corpus_lines(spark, data_dir)
    ws = reliable_checkpoint(W.word_counts(lines, "whitespace"))
    sp = reliable_checkpoint(W.word_counts(lines, "space"))
    return G.one_row(
        {
            "lines": G.count_of(lines),
            "whitespace_tokens": G.sum_of(ws, "count"),
            "whitespace_words": G.count_of(ws),
            "space_tokens": G.sum_of(sp, "count"),
            "space_words": G.count_of(sp),
        }
    )


def word_count_incremental(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Store the counts of odd-numbered lines, then merge the counts of even-numbered lines into the store."""
    base = store_path or fresh_path(spark, "word-count-store")
    lines = corpus_lines(spark, data_dir)
    first = W.word_counts(lines.where(F.col("line_no") % 2 == 1), "whitespace")
    first.write.parquet(f"{base}/v1")
    second = W.word_counts(lines.where(F.col("line_no") % 2 == 0), "whitespace")
    W.merge_counts(spark.read.parquet(f"{base}/v1"), second).write.parquet(f"{base}/v2")
    return spark.read.parquet(f"{base}/v2")


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct whitespace tokens."""
    words = W.token_rows(corpus_lines(spark, data_dir), "whitespace")
    return approx_distinct(words, "word").withColumnRenamed("estimate", "distinct_words")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter words (about half a percent of all tokens or more) with approximate counts."""
    return heavy_hitters(W.token_rows(corpus_lines(spark, data_dir), "whitespace"))


# Reference SQL (DuckDB) over a view named corpus_lines.
CORPUS_WORD_INDEX_SQL = r"""
SELECT word, source, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS lines FROM (
  SELECT source, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
  FROM (SELECT DISTINCT source, line_no, line FROM corpus_lines))
GROUP BY word, source"""

WORD_COUNT_WHITESPACE_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
GROUP BY word"""

WORD_COUNT_SPACE_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM corpus_lines)
GROUP BY word"""

TOP_WORDS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS position, word, count
  FROM ({WORD_COUNT_WHITESPACE_SQL}))
WHERE position <= 100"""

CORPUS_TOKEN_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM corpus_lines) AS lines,
       (SELECT sum(count) FROM ({WORD_COUNT_WHITESPACE_SQL}))::BIGINT AS whitespace_tokens,
       (SELECT count(*) FROM ({WORD_COUNT_WHITESPACE_SQL})) AS whitespace_words,
       (SELECT sum(count) FROM ({WORD_COUNT_SPACE_SQL}))::BIGINT AS space_tokens,
       (SELECT count(*) FROM ({WORD_COUNT_SPACE_SQL})) AS space_words"""

TOKENIZE_WHITESPACE_SQL = r"""
SELECT source, line_no, CAST(unnest(range(1, len(t) + 1)) AS INTEGER) AS token_no, unnest(t) AS token
FROM (SELECT source, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM corpus_lines)"""

_SPACE_TOKENS_SQL = r"""CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(line, ' '), ' ') END"""

TOKENIZE_SPACE_SQL = f"""
SELECT source, line_no, CAST(unnest(range(1, len(t) + 1)) AS INTEGER) AS token_no, unnest(t) AS token
FROM (SELECT source, line_no, {_SPACE_TOKENS_SQL} AS t FROM corpus_lines)"""

TOKENIZER_DISAGREEMENTS_SQL = f"""
SELECT DISTINCT ON (source, line_no) source, line_no, s AS space_tokens, w AS whitespace_tokens
FROM (SELECT source, line_no, {_SPACE_TOKENS_SQL} AS s,
             regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS w FROM corpus_lines)
WHERE s <> w"""

TYPICAL_WORD_PAIRS_SQL = r"""WITH l AS (
  SELECT source, line_no, any_value(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS t FROM corpus_lines GROUP BY source, line_no),
p AS (SELECT unnest(t[:-2]) AS x, unnest(t[2:]) AS y FROM l WHERE len(t) > 1),
n AS (SELECT x, y, count(*)::DOUBLE AS a FROM p GROUP BY x, y),
m AS (SELECT *, sum(a) OVER (PARTITION BY x) AS b, sum(a) OVER (PARTITION BY y) AS c, sum(a) OVER () AS n FROM n),
s AS (SELECT *, 2 * (a * ln(a * n / (b * c))
    + CASE WHEN b > a THEN (b - a) * ln((b - a) * n / (b * (n - c))) ELSE 0 END
    + CASE WHEN c > a THEN (c - a) * ln((c - a) * n / ((n - b) * c)) ELSE 0 END
    + CASE WHEN n - b - c + a > 0 THEN (n - b - c + a) * ln((n - b - c + a) * n / ((n - b) * (n - c))) ELSE 0 END) AS score FROM m)
SELECT x AS first_word, y AS second_word, a::BIGINT AS occurrences, b * c / n AS expected, score
FROM s WHERE a >= 2 AND a > b * c / n AND score >= 10.83"""
