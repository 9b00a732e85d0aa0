"""Detect license names and notices in documents with an exact set-similarity join. Spark SQL only.

Tokens are word bigrams, and a span of text matches a template if it contains enough of the
template's tokens. Templates are grouped into bands by length, and each band splits the texts into
overlapping blocks of a band-specific width. Tokens are sorted by ascending corpus frequency, so a
matching block and template must share a token in their prefixes (prefix filtering). Length and
positional filters prune most of the remaining candidates before any intersection is computed.

The texts are scanned once, and only tokens in the template vocabulary are passed downstream.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exists,
    explode,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from clickrank.llm.frames import (
    ascii_lower,
    integers,
    store,
    deduplicate_documents,
    integer_divide,
)
from clickrank.llm.license_texts import NAMES, NOTICES
from clickrank.operators.joins import join_small_table
from clickrank.operators.literals import constant_table
from clickrank.operators.ordering import with_row_number

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Band `b` contains the templates whose match window is at most 2^b tokens long.
MAX_BANDS = 32
MATCH = ("start_word", "end_word", "label", "containment")


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    percent: int = 80,
    names: Mapping[str, str] = NAMES,
) -> DataFrame:
    """Return one row per document with the license names and template matches found in it.

    Words are runs of digits, letters and non-ASCII characters, ASCII-lowercased and indexed from
    0. `names` maps phrases to labels. `templates` (label, text) defaults to the standard notices;
    templates with a null field or fewer than two words are ignored. Texts are never truncated.

    A match starts at a template token and contains at least `percent` percent of the template's
    distinct tokens, within a window (100 - `percent`) percent longer than the template. It ends at
    the last new distinct template token. Its fit is the number of distinct tokens matched, divided
    by the template's distinct tokens plus any non-template tokens in the span. A match is dropped
    if it overlaps one with a better fit, or a longer one with the same fit, so a notice is not
    also reported as the similar notice of another license.

    | Column | Meaning |
    | --- | --- |
    | n_words | Word count; 0 for a null text |
    | n_named, first_word, last_word | Phrase match count; first and last start position, or null |
    | named_labels | The labels of the matched phrases, sorted |
    | matches | (start_word, end_word, label, containment) of each match, sorted |
    | labels | The labels of phrases and matches, sorted |
    | score | The highest containment; 1 if a phrase is present, 0 if nothing matches |
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    if templates is None:
        labels, texts = zip(*NOTICES)
        templates = constant_table(docs.sparkSession, label=labels, text=texts)
    valid_templates = (
        templates.select("label", "text")
        .dropna()
        .select("label", _extract_words().alias("words"))
    )
    valid_templates = valid_templates.select(
        xxhash64("label", "words").alias("template"), "label", "words"
    )
    tokens = (
        _with_tokens(valid_templates)
        .select("template", "label", "at", "token")
        .dropna()
    )
    tokens = store(tokens, "template-tokens")
    n_tokens = tokens.count()

    vocabulary = store(tokens.select("token").distinct(), "template-vocabulary")
    docs = deduplicate_documents(docs.select("doc_id", "text"))
    scanned = store(_scan(docs, vocabulary, names), "tokens")
    hits = scanned.select("doc_id", "at", "token").dropna()
    frequencies = hits.select("token").union(vocabulary).groupBy("token").count()
    ranks = store(
        with_row_number(frequencies, ["count", "token"], "rank", n_tokens),
        "token-ranks",
    )

    template_sets = store(
        _template_sets(join_small_table(tokens, ranks, "token", "inner"), percent),
        "templates",
    )
    matches = _resolve_overlaps(
        _find_matches(
            _containment_candidates(
                template_sets, _candidate_blocks(hits, ranks, template_sets)
            )
        ),
        template_sets,
    )
    return _build_report(
        scanned.where(col("summary").isNotNull()).select("doc_id", "summary.*"), matches
    )


def _extract_words() -> Column:
    return regexp_extract_all(ascii_lower(coalesce("text", lit(""))), lit(WORD), 0)


def _with_tokens(df: DataFrame) -> DataFrame:
    """Explode `words` and add a bigram hash `token`, null for the last word or an empty array."""
    next_word = get("words", col("at") + 1)
    token = when(next_word.isNotNull(), xxhash64("word", next_word))
    words = df.select("*", posexplode_outer("words").alias("at", "word"))
    return words.withColumn("token", token)


def _scan(
    texts: DataFrame, vocabulary: DataFrame, names: Mapping[str, str]
) -> DataFrame:
    """Return vocabulary token positions, plus each document's first row with its `summary`."""
    summary = struct(
        size("words").cast("long").alias("n_words"),
        _find_license_names(names).alias("named"),
    )
    words = texts.select("doc_id", _extract_words().alias("words")).withColumn(
        "summary", summary
    )
    is_first = coalesce("at", lit(0)) == 0
    in_vocabulary = col("known").isNotNull()
    return (
        join_small_table(
            _with_tokens(words),
            vocabulary.withColumn("known", col("token")),
            "token",
            "left",
        )
        .where(is_first | in_vocabulary)
        .select(
            "doc_id",
            "at",
            col("known").alias("token"),
            when(is_first, col("summary")).alias("summary"),
        )
    )


def _find_license_names(names: Mapping[str, str]) -> Column:
    """Return an array of (at, label) for every occurrence of a license phrase in `words`."""
    empty_array = array().cast("array<struct<at: long, label: string>>")

    def find_phrase(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            integers(0, size("words")),
            lambda pos: (get("words", pos) == phrase[0])
            & (F.slice("words", pos + 1, len(phrase)) == lit(phrase)),
        )
        labelled = transform(
            starts,
            lambda pos: struct(pos.cast("long").alias("at"), lit(label).alias("label")),
        )
        return when(array_contains("words", phrase[0]), labelled).otherwise(empty_array)

    phrases = [
        (re.findall(WORD, text.encode().lower().decode()), label)
        for text, label in names.items()
    ]
    return concat(
        empty_array,
        *[find_phrase(phrase, label) for phrase, label in phrases if phrase]
    )


def _template_sets(tokens: DataFrame, percent: int) -> DataFrame:
    """Compute each template's window (`reach`), `band`, keys (`wanted`) and min overlap (`needed`).

    A key encodes both the token rank and the band, so a single join covers all bands.
    """
    length = F.max("at") + 1
    window_size = integer_divide(length * (200 - percent), 100).cast("int")
    keys = transform("ranks", lambda rank: rank * MAX_BANDS + col("band"))
    return (
        tokens.groupBy("template", "label")
        .agg(window_size.alias("reach"), sort_array(collect_set("rank")).alias("ranks"))
        .withColumn("band", F.length(F.bin(col("reach") - 1)))
        .select("label", "reach", "band", keys.alias("wanted"))
        .withColumn(
            "needed", integer_divide(size("wanted") * percent + 99, 100).cast("int")
        )
    )


def _candidate_blocks(
    hits: DataFrame, ranks: DataFrame, templates: DataFrame
) -> DataFrame:
    """Group hits into blocks, keeping those with enough distinct keys (`held`) for their band.

    Block `n` of band `b` covers tokens n * 2^b to (n + 2) * 2^b, so it fully contains every
    match that starts in its first half.
    """
    bands = templates.groupBy("band").agg(F.min("needed").alias("least"))
    keys = (
        templates.select("band", explode("wanted").alias("key"))
        .distinct()
        .join(bands, "band")
    )
    keys = keys.join(ranks, col("rank") == integer_divide(col("key"), MAX_BANDS))
    keys = store(keys.select("token", "band", "key", "least"), "band-keys")
    block_index = expr("shiftright(at, band)")
    return (
        join_small_table(hits, keys, "token", "inner")
        .withColumn(
            "block",
            explode(integers(greatest(block_index - 1, lit(0)), block_index + 1)),
        )
        .groupBy("doc_id", "band", "least", "block")
        .agg(sort_array(collect_list(struct("at", "key"))).alias("places"))
        .withColumn("held", sort_array(array_distinct("places.key")))
        .where(size("held") >= col("least"))
    )


def _containment_candidates(templates: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the (block, template) pairs that share at least `needed` keys."""
    min_overlap = col("needed")
    n_block_keys = size("held")
    prefix = F.slice("wanted", 1, size("wanted") - min_overlap + 1)
    index = store(
        templates.withColumn("key", explode(prefix)).drop("band"), "template-index"
    )
    probes = blocks.select(
        "*",
        posexplode(F.slice("held", 1, n_block_keys - col("least") + 1)).alias(
            "position", "key"
        ),
    )
    common_keys = array_intersect("held", "wanted")
    positional_filter = n_block_keys - col("position") >= min_overlap
    # A pair can join on several keys; deduplicate by keeping only its smallest common key.
    return join_small_table(probes, index, "key", "inner").where(
        positional_filter
        & (array_min(common_keys) == col("key"))
        & (size(common_keys) >= min_overlap)
    )


def _find_matches(candidates: DataFrame) -> DataFrame:
    """Return the matches that start in the first half of each candidate's block."""
    start = col("start_word")
    keys = col("inside.key")
    template_hits = F.filter("places", lambda hit: array_contains("wanted", hit["key"]))
    window_hits = F.filter(
        "own", lambda hit: hit["at"].between(start, start + col("reach") - 1)
    )
    last_new_key_pos = array_position(keys, element_at(array_distinct(keys), -1)).cast(
        "int"
    )
    n_unmatched = col("end_word") - start - 1 - last_new_key_pos
    # Explode a one-element array so the optimizer does not re-evaluate the filter at each use.
    return (
        candidates.withColumn("own", explode(array(template_hits)))
        .withColumn("start_word", explode("own.at"))
        .where("shiftright(start_word, band) = block")
        .withColumn("inside", explode(array(window_hits)))
        .withColumn("found", size(array_distinct(keys)))
        .where(col("found") >= col("needed"))
        .withColumn("end_word", element_at("inside.at", last_new_key_pos) + 2)
        .withColumn("containment", col("found") / size("wanted"))
        .withColumn("fit", col("found") / (size("wanted") + n_unmatched))
        .select("doc_id", *MATCH, "fit")
    )


def _resolve_overlaps(matches: DataFrame, templates: DataFrame) -> DataFrame:
    """Drop matches that overlap a better one, comparing within bins sized to the widest band."""
    max_band = templates.agg(F.max("band")).first()[0] or 0
    first_bin = shiftright("start_word", max_band)
    last_bin = shiftright(col("end_word") - 1, max_band)
    current = col("match")

    def ranking_key(match: Column) -> Column:
        return array(match["fit"], match["end_word"] - match["start_word"])

    def suppresses_current(other: Column) -> Column:
        overlaps = (other["start_word"] < current["end_word"]) & (
            current["start_word"] < other["end_word"]
        )
        return overlaps & (ranking_key(other) > ranking_key(current))

    return (
        matches.withColumn("cell", explode(sequence(first_bin, last_bin)))
        .groupBy("doc_id", "cell")
        .agg(collect_set(struct(*MATCH, "fit")).alias("rivals"))
        .withColumn("match", explode("rivals"))
        .groupBy("doc_id", "match")
        .agg(bool_or(exists("rivals", suppresses_current)).alias("beaten"))
        .where(~col("beaten"))
        .select("doc_id", "match.*")
    )


def _build_report(summaries: DataFrame, matches: DataFrame) -> DataFrame:
    match = struct(*MATCH)
    matches = matches.groupBy("doc_id").agg(
        sort_array(collect_set(match)).alias("matches")
    )
    n_named = size("named").cast("long")
    score = greatest(array_max("matches.containment"), (n_named > 0).cast("double"))
    return (
        summaries.join(matches, "doc_id", "left")
        .withColumn("matches", coalesce("matches", array()))
        .select(
            "doc_id",
            "n_words",
            n_named.alias("n_named"),
            array_min("named.at").alias("first_word"),
            array_max("named.at").alias("last_word"),
            sort_array(array_distinct("named.label")).alias("named_labels"),
            "matches",
            sort_array(array_union("named.label", "matches.label")).alias("labels"),
            score.alias("score"),
        )
    )
