"""License detection using the Dice coefficient over word bigrams, with built-in functions only.

A license may be a whole document or a notice within one, so every sentence, line and paragraph and
the full text are compared with the templates. Bigrams are joined to an inverted index of the
templates, and only passages that share a bigram with a template of compatible size are shuffled.
If a text contains enough of a template's bigrams, every span of consecutive lines is compared too.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_prepend,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exists,
    explode_outer,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from feedhouse.llm.documents import document_key, let, workspace
from feedhouse.llm.license_templates import standard_templates
from feedhouse.operators.sizes import fits_broadcast
from feedhouse.storage import Staging, materialize

MIN_DICE = 0.8
MAX_BROADCAST_INDEX_BYTES = 16 * 1024 * 1024

# Prevents rounding errors from pruning a template whose size is exactly at the bound.
_EPSILON = 1e-9

# Sentence delimiters, including the separators in footers such as "Home | Terms".
_SENTENCE_END = r"[.!?|·•]\s"

_ENTRY_TYPE = "struct<bigram: bigint, first: int>"

# `misfit` is the number of bigrams unique to the span or its template, minus the number shared.
_SPAN_TYPE = (
    "struct<distance: double, license: string, misfit: int, first: int, last: int>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each row's ``doc_id``, best ``license`` with its ``dice`` score, and all ``matches``.

    ``templates`` are (license, template text) pairs. Matching ignores case, punctuation and
    whitespace, and treats "licence" as "license". Each passage matches its most similar template,
    if the score is at least ``min_dice``. A match includes the passage's ``scope`` (sentence, line,
    paragraph or text) and its zero-based ``number`` in that scope. Ties are broken by license name.

    The "run" scope is a span of consecutive lines, possibly across paragraphs, numbered by its
    first line. When spans overlap, the one that maximizes shared minus unshared bigrams is kept, so
    part of a license is not mistaken for a shorter license. A span is omitted if the enclosing
    paragraph or text matches the same license.

    For rows with no match, including null or empty texts, ``license`` and ``dice`` are null and
    ``matches`` is empty.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    texts = docs.select(document_key(), "text")
    with workspace(docs.sparkSession) as staging:
        index = staging.keep(
            _build_template_index(
                docs, standard_templates() if templates is None else templates
            )
        )
        matches = materialize(_matches(staging, texts, index, min_dice))
    best_match = get("matches", 0)
    return (
        texts.select("document")
        .join(matches, "document", "left")
        .select(
            "document.doc_id",
            best_match["license"].alias("license"),
            best_match["dice"].alias("dice"),
            coalesce("matches", array()).alias("matches"),
        )
    )


def _word_hashes(text: Column) -> Column:
    """Normalize and tokenize the text, then hash each word."""
    normalized = replace(lower(text), lit("licence"), lit("license"))
    words = regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)
    return transform(words, lambda word: xxhash64(word))


def _bigrams(words: Column) -> Column:
    leading_words = F.slice(words, 1, greatest(F.size(words) - 1, lit(0)))
    return array_distinct(
        transform(leading_words, lambda word, i: xxhash64(word, words[i + 1]))
    )


def _build_template_index(
    docs: DataFrame, templates: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index from ``bigram`` to ``template``, ``license`` and ``template_size``."""
    template_array = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    one_row = docs.sparkSession.range(1, numPartitions=1)
    rows = one_row.select(posexplode(template_array).alias("template", "pair"))
    rows = rows.withColumn("bigrams", let(_word_hashes(col("pair")[1]), _bigrams))
    return rows.selectExpr(
        "template",
        "pair[0] AS license",
        "size(bigrams) AS template_size",
        "explode(bigrams) AS bigram",
    )


def _split_passages(texts: DataFrame) -> DataFrame:
    """Split texts into sentence, line, paragraph and full-text passages with their ``words``.

    Redundant scopes get null ``words``. For example, a single-paragraph text is compared only as
    that paragraph.
    """

    def enumerate_passages(scope: str, passages: Column) -> Column:
        return transform(
            passages,
            lambda words, number: struct(
                lit(scope).alias("scope"), number.alias("number"), words.alias("words")
            ),
        )

    def flatten_if_multiple(parts: Column) -> Column:
        return when(F.size(parts) > 1, flatten(parts))

    def split_paragraphs(lines: Column) -> Column:
        """Group lines into paragraphs, splitting at lines with no words (e.g. a bare ``#``)."""
        positions = transform(lines, lambda words, i: when(F.size(words) == 0, i))
        breaks = array_compact(positions)
        starts = array_prepend(breaks, -1)
        ends = array_append(breaks, F.size(lines))
        spans = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 2, end - start - 1)
        )
        return F.filter(spans, lambda span: F.size(span) > 0)

    def build_line_based_passages(lines: Column) -> Column:
        return let(
            split_paragraphs(lines),
            lambda paragraphs: concat(
                enumerate_passages("line", lines),
                enumerate_passages(
                    "paragraph", transform(paragraphs, flatten_if_multiple)
                ),
                enumerate_passages(
                    "text", array(flatten(flatten_if_multiple(paragraphs)))
                ),
            ),
        )

    def null_if_single(sentences: Column) -> Column:
        return transform(sentences, lambda words: when(F.size(sentences) > 1, words))

    def build_all_passages(by_line: Column) -> Column:
        return concat(
            enumerate_passages("sentence", flatten(transform(by_line, null_if_single))),
            let(
                transform(by_line, lambda sentences: flatten(sentences)),
                build_line_based_passages,
            ),
        )

    by_line = transform(
        split("text", "\n"),
        lambda line: transform(split(line, _SENTENCE_END), _word_hashes),
    )
    return texts.select("document", inline(let(by_line, build_all_passages)))


def _size_ratio(min_dice: float) -> float:
    """Return the maximum size ratio of either set to the other, or to their overlap, in a match."""
    return (2 - min_dice) / min_dice + _EPSILON


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if fits_broadcast(df, MAX_BROADCAST_INDEX_BYTES) else df


def _tokenize_lines(text: Column) -> Column:
    """Return the ``number``, ``opens`` flag and ``entries`` of each line that contains words.

    ``opens`` marks the start of a paragraph. Each entry holds a ``bigram`` that ends on the line
    and ``first``, the line it starts on, which a span must include to contain that bigram.
    """

    def build_line_struct(line: Column, prev_line: Column) -> Column:
        boundary_bigram = xxhash64(element_at(prev_line["words"], -1), line["words"][0])
        boundary_bigrams = array_compact(
            array(when(prev_line.isNotNull(), boundary_bigram))
        )

        def build_entry(is_within_line: Column, bigram: Column) -> Column:
            first = when(is_within_line, line["number"]).otherwise(prev_line["number"])
            return struct(bigram.alias("bigram"), first.alias("first"))

        entries = let(
            _bigrams(line["words"]),
            lambda bigrams: transform(
                array_union(bigrams, boundary_bigrams),
                lambda bigram, i: build_entry(i < F.size(bigrams), bigram),
            ),
        )
        starts_paragraph = ~prev_line["number"].eqNullSafe(line["number"] - 1)
        return struct(
            line["number"].alias("number"),
            starts_paragraph.alias("opens"),
            entries.alias("entries"),
        )

    lines = transform(
        split(text, "\n"),
        lambda line, number: struct(
            number.alias("number"), _word_hashes(line).alias("words")
        ),
    )
    return let(
        F.filter(lines, lambda line: F.size(line["words"]) > 0),
        lambda nonempty: transform(
            nonempty, lambda line, i: build_line_struct(line, get(nonempty, i - 1))
        ),
    )


def _matching_spans(lines: Column, templates: Column, min_dice: float) -> Column:
    """Return spans of one or more ``lines`` that reach ``min_dice``, each with its best template.

    A single pass maintains a sliding window of distinct bigrams, newest first, capped at one more
    than a match can contain. Every span ending at the current line is a prefix of that window.
    """
    ratio = _size_ratio(min_dice)
    max_size = array_max(
        transform(templates, lambda template: F.size(template["bigrams"]))
    )

    def count_overlap(entries: Column, template: Column) -> Column:
        return F.size(array_intersect(entries["bigram"], template["bigrams"]))

    def score_span(
        span: Column, template: Column, first: Column, last: Column
    ) -> Column:
        total_size = F.size(span) + F.size(template["bigrams"])
        return let(
            count_overlap(span, template),
            lambda overlap: struct(
                -2 * overlap / total_size,
                template["license"],
                total_size - 3 * overlap,
                first,
                last,
            ).cast(_SPAN_TYPE),
        )

    def find_spans_ending_at(last: Column, window: Column) -> Column:
        def find_best_match(candidates: Column, first: Column) -> Column:
            return let(
                F.filter(window, lambda e: e["first"] >= first),
                lambda span: array_min(
                    transform(
                        candidates,
                        lambda template: score_span(span, template, first, last),
                    )
                ),
            )

        eligible = F.filter(
            templates,
            lambda t: count_overlap(window, t) * ratio >= F.size(t["bigrams"]),
        )
        spans = let(
            eligible,
            lambda candidates: when(
                F.size(candidates) > 0,
                transform(
                    array_distinct(window["first"]),
                    lambda first: find_best_match(candidates, first),
                ),
            ),
        )
        return F.filter(spans, lambda span: -span["distance"] >= min_dice)

    def advance_window(state: Column, line: Column) -> Column:
        def truncate(entries: Column) -> Column:
            return F.slice(
                entries, 1, least(F.size(entries), max_size * ratio + 1).cast("int")
            )

        updated_window = let(
            truncate(line["entries"]),
            lambda new: truncate(
                concat(
                    new,
                    F.filter(
                        state["recent"],
                        lambda old: ~array_contains(new["bigram"], old["bigram"]),
                    ),
                )
            ),
        )
        return let(
            updated_window,
            lambda window: struct(
                window.alias("recent"),
                coalesce(
                    concat(state["runs"], find_spans_ending_at(line["number"], window)),
                    state["runs"],
                ).alias("runs"),
            ),
        )

    initial_state = struct(
        _empty_array(_ENTRY_TYPE).alias("recent"),
        _empty_array(_SPAN_TYPE).alias("runs"),
    )
    return aggregate(lines, initial_state, advance_window)["runs"]


def _empty_array(element_type: str) -> Column:
    return array().cast(f"array<{element_type}>")


def _find_best_spans(candidates: DataFrame, min_dice: float) -> DataFrame:
    """Find the best non-overlapping multi-line spans in each ``text`` that match its ``wordings``.

    ``paragraph`` is the number of the enclosing paragraph, or null if the span crosses paragraphs.
    """

    def append_if_disjoint(selected: Column, span: Column) -> Column:
        first, last = span["first"], span["last"]
        overlaps = exists(
            selected, lambda s: (s["first"] <= last) & (first <= s["last"])
        )
        return when(overlaps, selected).otherwise(array_append(selected, span))

    tokenized = candidates.select(
        "document", "wordings", _tokenize_lines(col("text")).alias("lines")
    )
    matching_spans = _matching_spans(col("lines"), col("wordings"), min_dice)
    ranked = sort_array(
        transform(
            matching_spans,
            lambda span: struct(
                span["misfit"],
                span["last"] - span["first"],
                span["first"],
                span.alias("run"),
            ),
        )
    )["run"]
    spans = tokenized.select(
        "document",
        expr("filter(lines, line -> line.opens).number AS openings"),
        inline_outer(aggregate(ranked, _empty_array(_SPAN_TYPE), append_if_disjoint)),
    )
    start, end = (
        f"size(filter(openings, n -> n <= `{bound}`)) - 1"
        for bound in ("first", "last")
    )
    return spans.where("`first` < `last`").selectExpr(
        "document",
        "distance",
        "license",
        "'run' AS scope",
        "`first` AS number",
        f"if({start} = {end}, {start}, NULL) AS paragraph",
    )


def _matches(
    staging: Staging, texts: DataFrame, index: DataFrame, min_dice: float
) -> DataFrame:
    """Return each matching ``document`` with its ``matches``, sorted best first.

    A paragraph or text that is too large to match a template may still contain a span that does.
    """
    ratio = _size_ratio(min_dice)
    size = col("size")
    template_size = col("template_size")
    is_multiline = col("scope").isin("paragraph", "text")
    passages = _split_passages(texts).withColumn("bigrams", _bigrams(col("words")))
    passage_key = ["document", "scope", "number"]
    bigrams = passages.select(
        *passage_key, F.size("bigrams").alias("size"), "bigrams"
    ).select(*passage_key, "size", explode_outer("bigrams").alias("bigram"))
    shared_bigrams = bigrams.join(_broadcast_if_small(index), "bigram").where(
        (is_multiline | (size <= template_size * ratio))
        & (template_size <= size * ratio)
    )
    scored = staging.keep(
        shared_bigrams.groupBy(
            *passage_key, "size", "template", "license", "template_size"
        )
        .agg(F.size(collect_set("bigram")).alias("overlap"))
        .where(template_size <= col("overlap") * ratio)
        .withColumn("distance", -2 * col("overlap") / (size + template_size))
    )
    matched = scored.where(-col("distance") >= min_dice)
    sort_key = struct("distance", "license", "scope", "number")
    passage_matches = (
        matched.groupBy(*passage_key)
        .agg(F.min(sort_key).alias("match"))
        .select("document", "match")
    )
    templates = index.groupBy("template", "license").agg(
        collect_list("bigram").alias("bigrams")
    )
    candidate_templates = staging.keep(
        scored.where(is_multiline)
        .select("document", "template")
        .distinct()
        .join(templates, "template")
        .groupBy("document")
        .agg(collect_list(struct("license", "bigrams")).alias("wordings"))
    )
    candidate_docs = texts.join(_broadcast_if_small(candidate_templates), "document")
    spans = staging.keep(_find_best_spans(candidate_docs, min_dice)).distinct()
    already_matched = expr(
        """document = holder AND license = match.license
        AND (match.scope = 'text' OR match.scope = 'paragraph' AND match.number = paragraph)"""
    )
    span_matches = spans.join(
        passage_matches.toDF("holder", "match"), already_matched, "left_anti"
    )
    all_matches = passage_matches.union(span_matches.select("document", sort_key))
    return all_matches.groupBy("document").agg(expr("""
        transform(sort_array(collect_list(match)), m -> named_struct(
            'license', m.license, 'dice', -m.distance, 'scope', m.scope, 'number', m.number))
    """).alias("matches"))
