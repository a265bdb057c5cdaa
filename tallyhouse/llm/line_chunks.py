"""Removing runs of lines that repeat anywhere in a corpus.

A rolling hash over the hashes of neighbouring lines gives each gap between lines a value, and a
text is cut where that value is a local minimum. Cuts thus depend only on nearby lines, and the
inside of a passage falls into the same chunks wherever it stands. Its ends do not, and a passage of
a few lines may hold no chunk at all. So the shortest passages that start or end at each line are
compared as well; together they cover every longer one. Only built-in functions are used.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import bind, row_key, join_document_results
from tallyhouse.operators.skew import broadcast_if_small, join_summary
from tallyhouse.scratch import materialized, workspace


def _chunk_boundaries(lines: Column, window: int, radius: int) -> Column:
    """The numbers of the lines that start a chunk, followed by the number of lines."""
    n_lines = F.size(lines)

    def rolling(hashes: Column) -> Column:
        """For each line, the cyclic polynomial hash of the ``window`` lines that end with it."""

        def roll(state: Column, value: Column) -> Column:
            return (
                shiftleft(state, 1)
                .bitwiseOR(shiftrightunsigned(state, 63))
                .bitwiseXOR(value)
            )

        def ending_with(_: Column, line: Column) -> Column:
            return reduce(
                roll,
                (
                    coalesce(get(hashes, line - back), lit(0))
                    for back in reversed(range(window))
                ),
            )

        return transform(hashes, ending_with)

    def minima(values: Column) -> Column:
        def is_cut(gap: Column) -> Column:
            around = (
                get(values, gap + step) for step in range(-radius, radius + 1) if step
            )
            inner = (
                (gap > radius)
                & (gap < n_lines - radius)
                & (get(values, gap) < least(*around))
            )
            return (gap == 0) | (gap == n_lines) | inner

        return F.filter(sequence(lit(0), n_lines), is_cut)

    return bind(bind(transform(lines, lambda line: xxhash64(line)), rolling), minima)


def _encode_span(first: Column, stop: Column) -> Column:
    """The lines from ``first`` to before ``stop`` as one number. Set operations on structs take quadratic time."""
    return shiftleft(first.cast("long"), 32) + (stop - first)


def _span_text(lines: Column, first: Column, size: Column) -> Column:
    return array_join(F.slice(lines, first + 1, size), "\n")


def _chunk_spans(lines: Column, filled: Column, window: int, radius: int) -> Column:
    """The runs between neighbouring cuts. Only the lines numbered ``filled``, the non-blank ones, decide the cuts.

    A blank line goes with the line before it, or else with the first chunk. That makes a chunk longer and
    less likely to recur, so it is divided again into as many parts of over ``radius`` non-blank lines as fit.
    """

    def start(cut: Column) -> Column:
        return when(cut == 0, 0).otherwise(coalesce(get(filled, cut), F.size(lines)))

    def between(cuts: Column, body: Callable[[Column, Column], Column]) -> Column:
        return bind(
            cuts,
            lambda own: transform(
                F.slice(own, 2, F.size(own)), lambda end, no: body(own[no], end)
            ),
        )

    def divided(cut: Column, end: Column) -> Column:
        has_blanks = start(end) - start(cut) > end - cut
        last = when(has_blanks, greatest(cut, end - radius - 1)).otherwise(cut)
        return sequence(cut, last, lit(radius + 1))

    cuts = bind(
        transform(filled, lambda line: lines[line]),
        lambda own: _chunk_boundaries(own, window, radius),
    )
    all_cuts = array_append(flatten(between(cuts, divided)), F.size(filled))
    chunks = between(all_cuts, lambda cut, end: _encode_span(start(cut), start(end)))
    return when(F.size(filled) >= 2, chunks).otherwise(array())


def _passage_spans(lines: Column, filled: Column, passage_words: int) -> Column:
    """The shortest runs of over ``passage_words`` words that start or end at one of the lines numbered ``filled``.

    A run that ends at a line is listed both without and with the blank lines after it.
    """

    def lines_needed(counts: Column) -> Column:
        """How many of the leading word counts make a passage; null if all of them do not."""

        def extend(run: Column, count: Column) -> Column:
            longer = struct(
                (run.words + count).alias("words"), (run.lines + 1).alias("lines")
            )
            return when(run.words > passage_words, run).otherwise(longer)

        empty = struct(lit(0).alias("words"), lit(0).alias("lines"))
        return aggregate(
            counts,
            empty,
            extend,
            lambda run: when(run.words > passage_words, run.lines),
        )

    def spans(counts: Column) -> Column:
        def around(line: Column, number: Column) -> Column:
            # Each of these lines has a word, so no shortest run reaches further than these slices.
            back = least(number, lit(passage_words))
            ahead = lines_needed(F.slice(counts, number + 1, passage_words + 1))
            behind = lines_needed(reverse(F.slice(counts, number - back + 1, back + 1)))
            after_blanks = coalesce(get(filled, number + 1), F.size(lines))
            starting = _encode_span(line, get(filled, number + ahead - 1) + 1)
            return bind(
                get(filled, number - behind + 1),
                lambda first: array(
                    starting,
                    _encode_span(first, line + 1),
                    _encode_span(first, after_blanks),
                ),
            )

        return array_compact(flatten(transform(filled, around)))

    return bind(
        transform(filled, lambda line: regexp_count(lines[line], lit(r"\S+"))), spans
    )


def extract_line_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1, passage_words: int = 50
) -> DataFrame:
    """``key``, ``first_line`` (from 0), ``n_lines``, ``content`` and ``is_chunk`` of each run of lines to compare.

    In a text with two or more non-blank lines, every line lies in one chunk. A cut is lower than all gaps
    within ``radius``, so chunks have over ``radius`` non-blank lines, and twice that plus one on average.
    The other runs may overlap: they are the shortest of over ``passage_words`` words that start or end
    at a line. No run is listed twice.
    """
    if min(window, radius, passage_words) < 1:
        raise ValueError(
            "The window, the radius and the words of a passage must be at least 1."
        )

    def runs(lines: Column) -> Column:
        def described(spans: Column, is_chunk: bool) -> Column:
            def run(span: Column) -> Column:
                first = shiftright(span, 32).cast("int")
                size = span.bitwiseAND(0xFFFF_FFFF).cast("int")
                content = _span_text(lines, first, size)
                fields = {
                    "first_line": first,
                    "n_lines": size,
                    "content": content,
                    "is_chunk": lit(is_chunk),
                }
                return struct(*(value.alias(name) for name, value in fields.items()))

            return transform(spans, run)

        def listed(filled: Column) -> Column:
            passages = _passage_spans(lines, filled, passage_words)
            return bind(
                _chunk_spans(lines, filled, window, radius),
                lambda chunks: concat(
                    described(chunks, True),
                    described(array_except(passages, chunks), False),
                ),
            )

        return bind(
            F.filter(
                sequence(lit(0), F.size(lines) - 1),
                lambda line: lines[line].rlike(r"\S"),
            ),
            listed,
        )

    # Selected beside the runs, the key would hash the whole text once for each of them.
    keyed = docs.select(row_key(docs).alias("key"), "text")
    return keyed.select("key", inline(bind(split("text", "\n"), runs)))


def _find_duplicate_candidates(
    docs: DataFrame, runs: DataFrame, work: str
) -> DataFrame:
    """The runs whose hash occurs twice. Runs overlap, so they travel without their content and get it back last."""
    hashed = materialized(
        runs.withColumn("hash", xxhash64("content")).drop("content"), work
    )
    repeated = hashed.groupBy("hash").count().where(col("count") > 1).select("hash")
    places = hashed.join(broadcast_if_small(repeated, work), "hash", "left_semi")
    listed = places.groupBy("key").agg(
        collect_set(struct("first_line", "n_lines", "is_chunk")).alias("runs")
    )

    def with_content(lines: Column) -> Column:
        return transform(
            "runs",
            lambda run: run.withField(
                "content", _span_text(lines, run.first_line, run.n_lines)
            ),
        )

    texts = docs.select(row_key(docs).alias("key"), "text").join(
        broadcast_if_small(listed, work), "key"
    )
    suspects = texts.select("key", inline(bind(split("text", "\n"), with_content)))
    return materialized(suspects.withColumn("hash", xxhash64("content")), work)


def _find_duplicate_occurrences(suspects: DataFrame) -> DataFrame:
    """For each document, the lines of its runs that equal an earlier run byte for byte, and their ``n_chunks``."""
    place = struct("key", "first_line")
    first_line = col("first_line")
    stop = first_line + col("n_lines")
    end = struct("key", stop.alias("first_line"))
    firsts = suspects.groupBy("hash", "content").agg(F.min(end).alias("first_end"))
    later = join_summary(suspects, firsts, ["hash", "content"]).where(
        place >= col("first_end")
    )

    lines = sequence(first_line, stop - 1)
    found = later.groupBy("key").agg(
        sort_array(array_distinct(flatten(collect_set(lines)))).alias("removed"),
        collect_set(when(col("is_chunk"), lines)).alias("chunks"),
    )
    further = array_except("removed", flatten("chunks"))
    n_stretches = F.size(
        array_except(further, transform(further, lambda line: line + 1))
    )
    return found.select(
        "key", "removed", (F.size("chunks") + n_stretches).alias("n_chunks")
    )


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1, passage_words: int = 50
) -> DataFrame:
    """Cut repeated chunks and passages from ``text``, and add ``removed_chunks`` and ``removed_lines``.

    Lines end at ``\\n``. A passage is any run of whole lines, or one line, with over ``passage_words`` words.
    The first occurrence has the lowest ``doc_id`` (nulls last), then the lowest line; every occurrence that
    starts after its end goes whole. Each stretch of lines removed outside the removed chunks counts as
    one further chunk. A text without repeats stays as it is, even if null or empty.
    Every row is returned, with an empty text if nothing is left. Rows with equal id and text are one
    document and get one result. Other columns pass through, unless they have an added column's name.
    """
    with workspace(docs.sparkSession) as work:
        suspects = _find_duplicate_candidates(
            docs, extract_line_chunks(docs, window, radius, passage_words), work
        )
        findings = broadcast_if_small(_find_duplicate_occurrences(suspects))

    def remaining(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), F.size(lines) - 1), "removed")
        return array_join(transform(kept, lambda line: lines[line]), "\n")

    text = when(isnull("removed"), col("doc.text")).otherwise(
        bind(split("doc.text", "\n"), remaining)
    )
    changed = (
        col("doc")
        .withField("text", text)
        .withField("removed_chunks", coalesce("n_chunks", lit(0)))
        .withField("removed_lines", coalesce(array_size("removed"), lit(0)))
    )
    return (
        join_document_results(docs, findings)
        .select(changed.alias("doc"))
        .select("doc.*")
    )
