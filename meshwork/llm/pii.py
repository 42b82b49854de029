"""Find personal data and credentials: fixed formats, and boosted trees over loose candidates.

Four formats have exact rules: e-mail addresses, IPv4 addresses, payment cards (Luhn check) and
international phone numbers.  Beyond them, high-recall generators propose overlapping candidate
spans -- opaque tokens, assigned values, loosely written numbers -- and gradient-boosted trees
decide from their format and their surroundings.

The trees learn from the corpus itself, on the candidates that touch no fixed format.  Published
formats of keys, national phone and identity numbers, and values behind a telling name such as
``password``, are the positive examples; all others count as negative.  The trees see neither the
names nor the published formats, only general traits such as the mix of characters, so they also
find values of the same make that no rule knows.  Every candidate of the corpus takes part.  Both
classes weigh the same in the fit, so rare kinds are learned too, and the decision threshold is
calibrated on the fifth of the candidates that is kept out of it.  The positive examples themselves
are always reported.

Everything is Column expressions: the trained trees are written out as nested conditions, so
scoring is a projection over the documents without any shuffle.  Its cost follows the length of a
text and the number of matches in it.

A NULL text counts as empty and stays NULL when redacted; empty tables give empty results; repeated
rows and repeated ids are treated one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = "[A-Za-z0-9._%+-]"
# Runs are matched possessively and only from their first character (or where the previous match
# ended), so a long run is read once.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Published formats by kind.
KNOWN = {
    # Keys of cloud, code hosting, chat, payment and model services.
    "secret": r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[oprsu]_[A-Za-z0-9]{36}|github_pat_[A-Za-z0-9_]{82}|glpat-[A-Za-z0-9_-]{20}"
    r"|xox[abeoprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}|npm_[A-Za-z0-9]{36}"
    r"|hf_[A-Za-z0-9]{34}|sk-(?:proj|svcacct|ant-[a-z]+[0-9]+)-[A-Za-z0-9_-]{20,}|sk-[A-Za-z0-9]{32,}",
    # North American numbers; area codes with a leading zero; pairs of digits after a zero.
    "national_phone": r"(?:1[\x20.-])?(?:\([2-9][0-9]{2}\)\x20?|[2-9][0-9]{2}[\x20.-])[2-9][0-9]{2}[\x20.-][0-9]{4}"
    r"|(?:\(0[1-9][0-9]{1,4}\)\x20?|0[1-9][0-9]{1,4}[\x20/-])[0-9]{3,4}[\x20-]?[0-9]{3,5}|0[1-9](?:[\x20.-][0-9]{2}){4}",
    # United States (social security), Brazil (CPF), France (social security, in groups).
    "identity_number": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}"
    r"|[12](?:\x20[0-9]{2}){3}(?:\x20[0-9]{3}){2}\x20[0-9]{2}",
}
_ALONE = {
    kind: rf"(?<![A-Za-z0-9]{'' if kind == 'secret' else '|[0-9][.,-]|[+]'})(?:{p})(?![A-Za-z0-9]{'' if kind == 'secret' else '|[.,-][0-9]'})"
    for kind, p in KNOWN.items()
}
# Values behind a telling name.
_NAMED = r"(?i)(?:password|passwd|secret|token|api.?key)\x20?[=:]\x20?[\"']?$"

_LOOSE = r"[0-9]|[A-Z]{16}|[=:]\x20?[\"']?[A-Za-z0-9_/+-]{8}"
# Patterns of candidates, each with a cheap pattern that every text with a match has.
CANDIDATES = {
    # Opaque tokens: long, with a digit among the first characters or in capitals throughout.
    r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]{0,40}[0-9]|[A-Z0-9]{16})[A-Za-z0-9_/+-]{12,}+": _LOOSE,
    # Values assigned to a name, as in configuration files.
    r"(?<=[=:]\x20?[\"']?)[A-Za-z0-9_/+-]{8,}+": _LOOSE,
    # Numbers in groups, however written.
    r"(?<![0-9+(])\(?[0-9](?:[\x20().-]{0,2}[0-9]){8,18}(?![0-9])": _LOOSE,
} | {p: p for p in _ALONE.values()}

PRECISION = 0.98


_SPAN = "struct<start:int,end:int,value:string>"


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even where a lambda refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(items: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each of one or more items, the value before it of a number that begins at 0 and that
    ``step(number, item)`` moves on.  The values are gathered as text: an array would be copied
    element by element at every step."""
    zero = F.struct(F.lit(0).alias("now"), F.lit("").alias("past"))

    def add(state: Column, item: Column) -> Column:
        past = F.concat(state["past"], state["now"].cast("string"), F.lit(","))
        return F.struct(step(state["now"], item).alias("now"), past.alias("past"))

    return F.split(F.rtrim(F.aggregate(items, zero, add, lambda s: s["past"]), F.lit(",")), ",").cast("array<int>")


def _wide(text: Column) -> Column:
    """``text`` with four bytes for every code point, so that ``_cut`` needn't count from its start."""
    return F.encode(text, "UTF-32")


def _cut(wide: Column, start: Column, end: Column) -> Column:
    part = F.substring(wide, start * 4 + 1, (end - start) * 4)
    # Decoding drops a leading byte order mark, so a space goes first.
    spaced = F.decode(F.concat(F.encode(F.lit(" "), "UTF-32"), part), "UTF-32")
    return F.substring(spaced, F.lit(2), end - start)


def _find(text: Column, pattern: str, needs: str) -> Column:
    """Spans (``start``, ``end``, ``value``) of all matches, in code points; empty when ``text``
    has no match of the cheap pattern ``needs``."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value"))

    def place(pairs: Column) -> Column:
        ends = _running(pairs, lambda at, p: at + F.length(p["gap"]) + F.length(p["value"]))
        return F.transform(F.arrays_zip(pairs.alias("pair"), ends.alias("at")), lambda p: span(p["pair"], p["at"]))

    def span(pair: Column, at: Column) -> Column:
        start = at + F.length(pair["gap"])
        return F.struct(start.alias("start"), (start + F.length(pair["value"])).alias("end"), pair["value"].alias("value"))

    # What follows the last match has no value.
    spans = F.filter(_bind(pairs, place), lambda s: s["value"].isNotNull())
    return F.when(text.rlike(needs), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _base_spans(text: Column) -> dict[str, Column]:
    """Valid spans of each fixed format."""
    found = {
        "email": _find(text, PATTERNS["email"], "@[A-Za-z0-9-]"),
        "ip": _find(text, PATTERNS["ip"], r"[0-9]\.[0-9]"),
        "card": _find(text, PATTERNS["card"], r"[0-9](?:[\x20-]?[0-9]){11}"),
        "phone": _find(text, PATTERNS["phone"], r"\+[0-9]"),
    }
    length = lambda s: F.length(_digits(s["value"]))
    return found | {
        "ip": F.filter(found["ip"], lambda s: s["value"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
        "card": F.filter(
            found["card"], lambda s: length(s).between(12, 19) & F.call_function("luhn_check", _digits(s["value"]))
        ),
        "phone": F.filter(found["phone"], lambda s: length(s).between(9, 15)),
    }


def _tagged(spans: Column, kind: Callable[[Column], Column], rank: int) -> Column:
    return F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), kind(s).alias("kind"))
    )


def _share(value: Column, chars: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{chars}]", "")) / F.length(value)


def _features(value: Column, before: Column) -> Column:
    """General traits of a candidate and of what stands just before it, as an array."""
    traits = [
        F.length(value),
        F.length(_digits(value)),
        _share(value, "0-9"),
        _share(value, "A-Z"),
        _share(value, "a-f0-9"),
        _share(value, "a-z"),
        F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
        F.length(F.regexp_replace(value, "[^() .-]", "")),
        # Changes between kinds of characters, and how much of it reads like words.
        F.regexp_count(value, F.lit("[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])")) / F.length(value),
        F.length(F.regexp_replace(value, "[A-Za-z]?[a-z]{3,}", "")) / F.length(value),
        before.rlike(r"[=:]\x20?[\"']?$"),
        before.rlike(r"[\"']$"),
        before.rlike(r"[0-9]\x20?$"),
    ]
    return F.array(*[t.cast("double") for t in traits])


def _candidates(text: Column, base: Column) -> Column:
    """Distinct candidate spans that overlap no span of ``base``, with the 24 characters before each."""
    mark = lambda s, at, fixed: F.struct(s[at].alias("at"), F.lit(fixed).alias("fixed"), s.alias("span"))

    def free(marks: Column) -> Column:
        reach = _running(marks, lambda r, m: F.when(m["fixed"], F.greatest(r, m["span"]["end"])).otherwise(r))
        # Equal candidates are neighbours.
        new = lambda m, i: ~m["fixed"] & ~m.eqNullSafe(F.get(marks, i - 1))
        kept = lambda reach: F.filter(marks, lambda m, i: new(m, i) & (F.get(reach, i) <= m["span"]["start"]))
        return F.transform(_bind(reach, kept), lambda m: m["span"])

    def marks(found: Column) -> Column:
        # Candidates stand at their end and fixed spans at their start, so all fixed spans that begin
        # before a candidate ends have been passed when its turn comes.
        return F.sort_array(
            F.concat(F.transform(found, lambda s: mark(s, "end", False)), F.transform(base, lambda s: mark(s, "start", True)))
        )

    def with_context(spans: Column, wide: Column) -> Column:
        before = lambda s: _cut(wide, F.greatest(s["start"] - 24, F.lit(0)), s["start"])
        return F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["value"], before(s).alias("before")))

    found = F.concat(*[_find(text, pattern, needs) for pattern, needs in CANDIDATES.items()])
    context = lambda f: _bind(_wide(text), lambda wide: with_context(_bind(marks(f), free), wide))
    empty = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    return _bind(found, lambda f: F.when(F.size(f) > 0, context(f)).otherwise(empty))


def _spell_out(node, features: Column) -> Column:
    """A trained tree as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    left, right = _spell_out(node.leftChild(), features), _spell_out(node.rightChild(), features)
    return F.when(features[split.featureIndex()] <= split.threshold(), left).otherwise(right)


def _certain(span: Column) -> Column:
    """Whether a candidate has a published format or stands behind a telling name."""
    return span["value"].rlike(f"^(?:{'|'.join(KNOWN.values())})$") | span["before"].rlike(_NAMED)


def _kind(span: Column) -> Column:
    """Kind of a selected candidate, by how it is written."""
    is_a = lambda kind: span["value"].rlike(f"^(?:{KNOWN[kind]})$")
    loose = span["value"].rlike(r"^[\x20().0-9-]+$") & ~span["before"].rlike(_NAMED)
    return (
        F.when(is_a("national_phone"), "national_phone")
        .when(is_a("identity_number"), "identity_number")
        .when(loose, "number")
        .otherwise("secret")
    )


class SpanModel:
    """Boosted trees over candidate spans with a calibrated threshold.  Certain candidates are
    selected without them; ``None`` trees select no others."""

    def __init__(self, model=None, threshold: float = float("inf")):
        self.trees = [] if model is None else [t._java_obj.rootNode() for t in model.trees]
        self.weights = [] if model is None else list(model.treeWeights)
        self.threshold = threshold

    def margin(self, features: Column) -> Column:
        total = F.lit(0.0)
        for tree, weight in zip(self.trees, self.weights):
            total = total + F.lit(float(weight)) * _spell_out(tree, features)
        return total

    def selects(self, span: Column) -> Column:
        if self.threshold == float("inf"):
            return _certain(span)
        return _certain(span) | (_bind(_features(span["value"], span["before"]), self.margin) >= self.threshold)


def train_span_model(documents: DataFrame, rows: int | None = None, precision: float = PRECISION) -> SpanModel:
    """Fit the trees on the candidates of all texts, and pick the lowest threshold that keeps
    ``precision`` on the fifth of them that is held out.  A corpus whose candidates are all of one
    class gives a model without trees.

    For a quick look, ``rows`` limits the candidates, half of each class and chosen by hash."""
    text = F.coalesce("text", F.lit(""))
    found = _bind(F.concat(*_base_spans(text).values()), lambda base: _candidates(text, base))
    candidates = documents.select("doc_id", F.explode(found).alias("s")).select(
        F.xxhash64("doc_id", "s.start", "s.end").alias("order"),
        _certain(F.col("s")).cast("double").alias("label"),
        _features(F.col("s.value"), F.col("s.before")).alias("traits"),
    )
    half = None if rows is None else rows // 2
    if half is not None:
        draw = lambda label: candidates.filter(F.col("label") == label).orderBy("order", "traits").limit(half)
        candidates = draw(1.0).union(draw(0.0))
    candidates.persist()
    try:
        classes = candidates.groupBy("label").agg(F.count("label").alias("n"), F.max("order").alias("last")).collect()
        # The hashes are even, so a full half stands for the share of all hashes up to its largest.
        weights = {row["label"]: 2.0**64 / (row["last"] + 2.0**63 + 1) if row["n"] == half else 1.0 for row in classes}
        sizes = {row["label"]: row["n"] for row in classes}
        fit_rows, held_out = (candidates.filter((F.pmod("order", F.lit(5)) == 0) == kept) for kept in (False, True))
        if fit_rows.select("label").distinct().count() < 2:
            return SpanModel()
        balance = F.when(F.col("label") == 1, sum(sizes.values()) / 2 / sizes[1.0]).otherwise(sum(sizes.values()) / 2 / sizes[0.0])
        trees = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=7, cacheNodeIds=False, weightCol="weight")
        model = SpanModel(trees.fit(fit_rows.select("label", balance.alias("weight"), array_to_vector("traits").alias("features"))))
        # A handful of distinct margins: one per combination of leaves.
        margin = F.round(model.margin(F.col("traits")), 6).alias("m")
        groups = held_out.groupBy(margin).agg(F.sum("label").alias("hits"), F.count("label").alias("n"))
        hits = total = 0.0
        for row in groups.orderBy(F.desc("m")).collect():
            found = row["hits"] * weights[1.0]
            hits, total = hits + found, total + found + (row["n"] - row["hits"]) * weights.get(0.0, 1.0)
            if hits >= precision * total:
                model.threshold = row["m"] - 1e-6
        return model
    finally:
        candidates.unpersist()


def _pii(text: Column, model: SpanModel) -> Column:
    base = _base_spans(text)

    def spans(found: Column) -> Column:
        fixed = [_tagged(found[kind], lambda _, kind=kind: F.lit(kind), i) for i, kind in enumerate(base)]
        candidates = _candidates(text, F.concat(*[found[kind] for kind in base]))
        return F.sort_array(F.concat(*fixed, _tagged(F.filter(candidates, model.selects), _kind, len(base))))

    return _bind(F.struct(*[s.alias(kind) for kind, s in base.items()]), spans)


def find_pii(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add the array ``pii`` to ``documents``: spans (``start``, ``rank``, ``end``, ``kind``) in
    code points, ordered by start.  Kinds are ``email``, ``ip``, ``card``, ``phone`` and, for chosen
    candidates, those of ``KNOWN`` and ``number`` for other loosely written numbers.  A column
    ``pii`` is replaced.
    """
    return documents.withColumn("pii", _pii(F.coalesce("text", F.lit("")), model))


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``documents`` with every span of personal data in ``text`` replaced by its kind in angle
    brackets; overlapping spans become one.  NULL texts stay NULL."""
    text = F.col("text")
    last = F.struct(F.length(text).alias("start"), F.lit(0).alias("rank"), F.length(text).alias("end"), F.lit(None).cast("string").alias("kind"))

    def rewrite(spans: Column, wide: Column) -> Column:
        reach = _running(spans, lambda at, s: F.greatest(at, s["end"]))

        def part(span: Column, at: Column) -> Column:
            mark = F.when(span["start"] >= at, F.concat(F.lit("<"), span["kind"], F.lit(">")))
            return F.concat(_cut(wide, at, F.greatest(span["start"], at)), F.coalesce(mark, F.lit("")))

        parts = F.arrays_zip(spans.alias("span"), reach.alias("at"))
        return F.array_join(F.transform(parts, lambda p: part(p["span"], p["at"])), "")

    def clean(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _bind(_wide(text), lambda wide: _bind(F.concat(spans, F.array(last)), lambda all_: rewrite(all_, wide)))).otherwise(text)

    return documents.withColumn("text", _bind(_pii(F.coalesce(text, F.lit("")), model), clean))
