"""Personal data and the terms that give it away, in built-in functions only.

Patterns find the protected entities: email and IP addresses, card and phone numbers. Masking those
is not enough if the words around them identify the same person. Following Sanchez and Batet (2016),
an entity c holds -log p(c) of information, and a term t discloses log p(c, t) / (p(c) p(t)) of it,
where p is a share of all documents. Their ratio, the disclosure, is 1 if every document with the
term has the entity, and 0 if the two are independent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsignal.llm.spans import Rule, find_spans, collect_document_spans
from wardsignal.llm.tables import (
    get_document_texts,
    keeps_only_result,
    stage_lookup_table,
    materialize,
)

_PIECE_CHARACTERS = 65_536
_SHINGLE_WORDS = 5
_DUPLICATE_THRESHOLD_PERCENT = 80


def _has_valid_octets(address: Column) -> Column:
    return F.forall(
        F.split(address, r"\."),
        lambda part: part.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _extract_digits(number: Column) -> Column:
    return F.regexp_replace(number, "[^0-9]", "")


def _passes_luhn(number: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(place % 2 == 1, doubled).otherwise(digit).cast("long")

    terms = F.transform(
        F.split(F.reverse(F.right(_extract_digits(number), F.lit(19))), ""), weighted
    )
    total = F.aggregate(
        terms, F.lit(0).cast("long"), lambda so_far, term: so_far + term
    )
    return F.length(_extract_digits(number)).between(12, 19) & (total % 10 == 0)


# Look-behinds and possessive repeats keep time linear and the stack flat on long runs. They do not
# change what is matched: a match can only begin where a run does, or where the last match ended.
ENTITY_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    Rule("card", r"[0-9](?:[ -]?[0-9]){11,}+", _passes_luhn),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: F.length(_extract_digits(text)).between(9, 15),
    ),
)
TERM_RULE = Rule("term", r"[\p{L}\p{N}]+")


def first_letters(term: Column) -> Column:
    """The default generalization: ``kowalski`` becomes ``kow*``."""
    return F.concat(F.left(term, F.lit(3)), F.lit("*"))


@dataclass(frozen=True)
class SanitizationConfig:
    """When a term counts as revealing, and what may stand in for it.

    A term reveals an entity if its disclosure is at least ``max_disclosure`` and the two occur
    together in at least ``min_texts`` different texts. One text is no evidence, since every rare
    word goes with whatever its document holds. Neither are its near copies: a text does not count
    if 80% of its five-word runs are in texts with smaller ids that hold a recurring entity too.
    ``generalize`` maps a lower-case term to a broader one, or to null if there is none.
    """

    max_disclosure: float = 0.95
    min_texts: int = 2
    generalize: Callable[[Column], Column] = first_letters

    def __post_init__(self) -> None:
        if not 0 < self.max_disclosure <= 1 or self.min_texts < 1:
            raise ValueError(
                "max_disclosure must be above 0 and at most 1, and min_texts positive"
            )


@keeps_only_result
def find_personal_data(
    documents: DataFrame,
    *,
    rules: Sequence[Rule] = ENTITY_RULES,
    sanitization: SanitizationConfig = SanitizationConfig(),
) -> DataFrame:
    """Per ``doc_id``, the ``spans`` that ``spans.redact`` should replace.

    Every match of ``rules`` is a span, to be replaced by its kind in brackets. A term that reveals
    an entity is a span of kind ``term`` wherever else it stands, above all in documents that do not
    hold the entity and would give it away. It is replaced by its generalization, or removed if that
    reveals an entity too. Such terms that are one character apart form one span.

    A null text is empty, and a long one is read whole, in pieces. Rows without an id are left out,
    and a repeated id counts once, with its greatest text. Copies under different ids count in all
    shares. Other columns are ignored, and no documents give no rows.
    """
    texts = get_document_texts(documents)
    # A plain search for the rare character is much cheaper than trying the pattern at every word.
    has_at_sign = (
        {"email": F.col("text").contains("@")} if ENTITY_RULES[0] in rules else {}
    )
    entities = materialize(find_spans(texts, rules, has_at_sign))
    spans = entities.selectExpr(
        "* EXCEPT (value)", "concat('[', upper(kind), ']') AS replacement"
    )
    subjects = materialize(_find_recurring_subjects(entities, sanitization.min_texts))
    if not subjects.isEmpty():
        revealing = _find_revealing_terms(texts, subjects, sanitization)
        if not revealing.isEmpty():
            spans = spans.unionByName(_find_term_spans(texts, revealing, spans))
    return collect_document_spans(
        texts, spans, [rule.kind for rule in (*rules, TERM_RULE)]
    )


def _find_term_spans(
    texts: DataFrame, revealing: DataFrame, entities: DataFrame
) -> DataFrame:
    """The runs of ``revealing`` terms in all texts, without the terms inside ``entities``."""
    pieces = _chunk_texts(texts)
    affected = (
        pieces.select(
            "doc_id", "piece", F.explode(_extract_terms(distinct=True)).alias("term")
        )
        .join(revealing, "term", "left_semi")
        .select("doc_id", "piece")
        .distinct()
    )
    # Each piece stands in for a document, so that its words are placed where they are.
    searched = (
        pieces.join(stage_lookup_table(affected), ["doc_id", "piece"])
        .selectExpr(
            "struct(doc_id AS id, characters_before, bytes_before) AS doc_id", "text"
        )
        .repartition("doc_id")
    )
    terms = (
        find_spans(searched, [TERM_RULE])
        .join(revealing, F.lower("value") == F.col("term"))
        .selectExpr(
            *("doc_id.id AS doc_id", "kind", "replacement"),
            *(
                f"doc_id.characters_before + {end} AS {end}"
                for end in ("start", "stop")
            ),
            *(
                f"doc_id.bytes_before + {end} AS {end}"
                for end in ("byte_start", "byte_stop")
            ),
        )
    )
    is_term = f"kind = '{TERM_RULE.kind}'"
    in_order = "OVER (PARTITION BY doc_id ORDER BY start)"
    replacements = "sort_array(collect_list(struct(start, replacement))).replacement"
    return (
        entities.unionByName(terms)
        .selectExpr("*", f"max(if({is_term}, 0, stop)) {in_order} AS masked_to")
        .filter(f"{is_term} AND stop > masked_to")
        .selectExpr("*", f"start - 1 <=> lag(stop) {in_order} AS follows")
        .selectExpr("*", f"max(if(follows, 0, start)) {in_order} AS run")
        .groupBy(
            "doc_id", "kind", "run", F.expr(f"(start - run) div {_PIECE_CHARACTERS}")
        )
        .agg(
            *(F.min(name).alias(name) for name in ("start", "byte_start")),
            *(F.max(name).alias(name) for name in ("stop", "byte_stop")),
            F.expr(f"array_join({replacements}, ' ') AS replacement"),
        )
        .select(entities.columns)
    )


def _find_revealing_terms(
    texts: DataFrame, subjects: DataFrame, settings: SanitizationConfig
) -> DataFrame:
    """Each ``term`` that reveals an entity, with its ``replacement``."""
    unsafe = materialize(_find_revealing_forms(texts, subjects, settings))
    return stage_lookup_table(
        unsafe.toDF("term")
        .withColumn("form", settings.generalize(F.col("term")))
        .join(unsafe.withColumn("is_unsafe", F.lit(True)), "form", "left")
        .selectExpr("term", "if(is_unsafe OR form IS NULL, '', form) AS replacement")
    )


def _find_revealing_forms(
    texts: DataFrame, subjects: DataFrame, settings: SanitizationConfig
) -> DataFrame:
    """Each ``form``, a term or a generalization, that reveals one of the ``subjects``.

    Only forms that enough holders of a subject have are counted in the corpus. Two bounds then keep
    a document's subjects from being paired with all of its words, and lose no form. A form that
    meets subjects in ``n_held`` documents discloses the most if one subject is in exactly those.
    And it cannot meet a subject in more documents than that subject is in.
    """
    n_documents = texts.count()

    def reveals(n_both: Column, n_subject: Column) -> Column:
        information = F.log(n_documents / n_subject)
        disclosure = 1 + F.try_divide(F.log(n_both / F.col("n_form")), information)
        return disclosure >= settings.max_disclosure

    def tally(rows: DataFrame, name: str, *by: str) -> DataFrame:
        counts = F.count("*").alias(name), F.count_if("is_original").alias("n_texts")
        return (
            rows.groupBy(*by)
            .agg(*counts)
            .filter(F.col("n_texts") >= settings.min_texts)
        )

    n_held = F.col("n_held")
    n_subject = F.col("n_subject")
    held = _get_subject_document_forms(texts, subjects, settings)
    candidates = stage_lookup_table(tally(held, "n_held", "form").drop("n_texts"))
    suspects = _with_document_frequencies(candidates, texts, settings).filter(
        reveals(n_held, n_held)
    )
    together = (
        materialize(held.join(stage_lookup_table(suspects), "form"))
        .join(subjects, "doc_id")
        .filter(reveals(F.least(n_held, n_subject), n_subject))
    )
    risky = tally(together, "n_both", "subject", "n_subject", "form", "n_form")
    return risky.filter(reveals(F.col("n_both"), n_subject)).select("form").distinct()


def _find_recurring_subjects(entities: DataFrame, min_texts: int) -> DataFrame:
    """Each ``doc_id`` with each recurring ``subject`` in it, which ``n_subject`` documents hold.

    Entities that occur in exactly the same documents have the same statistics and are one subject,
    so an address list that is copied a few times does not pair every address with every term.
    """
    name = "if(kind IN ('card', 'phone'), regexp_replace(value, '[^0-9]', ''), lower(value))"
    mentions = entities.selectExpr("doc_id", "kind", f"{name} AS name").distinct()
    recurring = materialize(
        mentions.groupBy("kind", "name")
        .agg(
            F.expr("bit_xor(xxhash64(doc_id)) AS subject"),
            F.count("*").alias("n_subject"),
        )
        .filter(F.col("n_subject") >= min_texts)
    )
    named = mentions.join(recurring, ["kind", "name"])
    return named.select("doc_id", "subject", "n_subject").distinct()


def _get_subject_document_forms(
    texts: DataFrame, subjects: DataFrame, settings: SanitizationConfig
) -> DataFrame:
    """Each ``form`` of each ``doc_id`` with a subject, and whether that text ``is_original``."""
    holding = texts.join(
        stage_lookup_table(subjects.select("doc_id").distinct()), "doc_id"
    )
    pieces = _chunk_texts(holding).select("doc_id", "piece", "is_cut", "text")
    holders = materialize(pieces.repartition("doc_id", "piece"))
    forms = holders.select(
        "doc_id", "is_cut", F.explode(_extract_forms(settings)).alias("form")
    )
    once = forms.filter("NOT is_cut").union(forms.filter("is_cut").distinct())
    return materialize(
        once.drop("is_cut").join(
            stage_lookup_table(_flag_original_documents(holders)), "doc_id"
        )
    )


def _flag_original_documents(pieces: DataFrame) -> DataFrame:
    """Per ``doc_id``, whether it ``is_original``: enough of its runs are in no smaller id."""
    starts = f"sequence(1, greatest(size(words) - {_SHINGLE_WORDS - 1}, 1))"
    hashes = f"transform({starts}, at -> xxhash64(slice(words, at, {_SHINGLE_WORDS})))"
    worded = pieces.select("doc_id", _extract_terms(distinct=False).alias("words"))
    runs = worded.selectExpr("doc_id", f"explode({hashes}) AS run").distinct()
    firsts = runs.groupBy("run").agg(F.min("doc_id").alias("doc_id"))
    return (
        runs.selectExpr("doc_id", f"{_DUPLICATE_THRESHOLD_PERCENT - 100} AS vote")
        .union(firsts.selectExpr("doc_id", "100"))
        .groupBy("doc_id")
        .agg(F.expr("sum(vote) > 0 AS is_original"))
    )


def _with_document_frequencies(
    candidates: DataFrame, texts: DataFrame, settings: SanitizationConfig
) -> DataFrame:
    """Adds ``n_form``, the documents that have the ``form``. Only cut texts need telling apart."""
    return (
        _chunk_texts(texts)
        .selectExpr("if(is_cut, doc_id, NULL) AS cut", "text")
        .select("cut", F.explode(_extract_forms(settings)).alias("form"))
        .join(candidates, "form")
        .groupBy(*candidates.columns)
        .agg(F.expr("count_if(cut IS NULL) + count(DISTINCT cut) AS n_form"))
    )


def _chunk_texts(texts: DataFrame) -> DataFrame:
    """The texts cut between words, so that no row ever holds all words of a very long one."""
    pattern = rf"(?s).{{1,{_PIECE_CHARACTERS}}}+(?>{TERM_RULE.pattern})?"
    is_short = F.octet_length("text") <= _PIECE_CHARACTERS
    cut = F.regexp_extract_all("text", F.lit(pattern), 0)
    before = "aggregate(slice({0}, 1, piece), 0L, (total, size) -> total + size) AS {0}_before"
    offsets = map(before.format, ("characters", "bytes"))
    return (
        texts.select(
            "doc_id", F.when(is_short, F.array("text")).otherwise(cut).alias("parts")
        )
        .selectExpr(
            *("*", "size(parts) > 1 AS is_cut"),
            "transform(parts, part -> length(part)) AS characters",
            "transform(parts, part -> octet_length(part)) AS bytes",
        )
        .selectExpr("* EXCEPT (parts)", "posexplode_outer(parts) AS (piece, text)")
        .selectExpr("doc_id", "piece", "is_cut", "text", *offsets)
    )


def _extract_terms(*, distinct: bool) -> Column:
    """The lower-case terms of ``text``: all in order, or one for each way they are written."""
    written = F.regexp_extract_all("text", F.lit(TERM_RULE.pattern), 0)
    return F.transform(
        F.array_distinct(written) if distinct else written, lambda w: F.lower(w)
    )


def _extract_forms(settings: SanitizationConfig) -> Column:
    """The distinct terms of ``text`` and their generalizations."""

    def widened(terms: Column) -> Column:
        general = F.array_compact(
            F.transform(terms, lambda term: settings.generalize(term))
        )
        return F.array_union(terms, general)

    # As the one element of an array, the terms are found once and used twice.
    return F.transform(F.array(_extract_terms(distinct=True)), widened)[0]
