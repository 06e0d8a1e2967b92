"""Find and redact personal data: format rules first, then boosted trees over looser candidates."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigila.llm.rows import row_columns, whole_row
from vigila.session import checkpointed
from vigila.sources.tables import scan_table

PRECISION = 0.99  # share of right spans that a score must reach on candidates that its trees did not learn from
MOST_CUTS = 256   # places where a tree may cut a feature; its square is the number of different candidates that all count for them

# A quick sign that a text can hold the kind, and the pattern of the kind.  Possessive repeats and
# look-behinds keep long runs of digits or letters from being scanned again from each character.
KINDS = {
    "email": (r"@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){15}", r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# Telephone numbers written without a country code; only the trees can accept these.
LOOSE_PHONE = (r"[0-9]{3}[\x20.-][0-9]{4}", r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9])")
FEATURES = [f"f{i}" for i in range(9 + len(KINDS))]
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the Luhn sum of a string of digits ends in 0."""
    def worth(place: Column) -> Column:
        digit = F.substring(digits, place, 1).cast("int") * F.when((F.length(digits) - place) % 2 == 1, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + worth(place)) % 10 == 0


def _is_valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(match)).between(16, 19), _luhn(_digits(match))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


def _spans(text: Column, kind: str, sign: str, pattern: str, loose: bool = False) -> Column:
    """All matches of a pattern with their code-point places and the characters around them."""
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))
    both = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), part["match"].alias("match"))
        return F.struct(end.alias("at"), F.when(part["match"].isNull(), done["found"]).otherwise(F.array_append(done["found"], span)).alias("found"))

    placed = F.aggregate(both, start, step, lambda done: done["found"])
    described = F.transform(placed, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match"),
        F.substring(text, F.greatest(s["start"] - 11, F.lit(1)), F.least(s["start"], F.lit(12))).alias("before"),
        F.substring(text, s["end"] + 1, F.lit(1)).alias("after"),
        (F.lit(False) if loose else _is_valid(kind, s["match"])).alias("valid"), F.lit(loose).alias("loose")))
    return F.when(text.rlike(sign), described)


def _features(spans: DataFrame) -> DataFrame:
    """Numbers that describe a candidate's format and surroundings, not the rule that validates it."""
    m = F.col("span.match")
    count = lambda pattern: F.regexp_count(m, F.lit(pattern)).cast("double")
    named = F.lower("span.before").rlike(r"(?:tel|phone|call|fax|mobile|card|visa|mail|ip|contact)[^a-z]*$").cast("double")
    columns = [F.length(m).cast("double"), count("[0-9]"), count(r"[\x20-]"), count(r"\."), count("@"), count(r"[()]"), named,
               F.col("span.before").rlike(r"[\w#$-]$").cast("double"), F.col("span.after").rlike(r"[\w-]").cast("double"),
               *[(F.col("span.kind") == kind).cast("double") for kind in KINDS]]
    return spans.select("*", *[c.alias(name) for c, name in zip(columns, FEATURES, strict=True)])


def _accepted(spans: DataFrame) -> DataFrame | None:
    """Candidates that fail the format rules or that none covers, but that the trees accept.

    The trees learn which candidates pass the rules from format and context alone, from all
    candidates; those with equal features count as one row with their number as weight.  For the
    threshold, each half of the candidates is scored by trees that learnt from the other half.  It is
    the lowest score from which all candidates together are right often enough.
    """
    half = F.pmod(F.xxhash64("span.match"), F.lit(2)).alias("half")
    known = _features(spans.where("not span.loose")).groupBy(F.col("span.valid").cast("double").alias("label"), half, *FEATURES)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = checkpointed(vectors.transform(known.agg(F.count("*").cast("double").alias("weight"))).select("label", "half", "features", "weight"))
    if known.select("label", "half").distinct().count() < 4:
        return None
    learner = GBTClassifier(maxIter=8, maxDepth=3, maxBins=MOST_CUTS, weightCol="weight", seed=7)
    score = F.round(vector_to_array("probability")[1], 3)
    parts = [learner.fit(known.where(F.col("half") != own)).transform(known.where(F.col("half") == own)) for own in (0, 1)]
    judged = parts[0].unionAll(parts[1]).groupBy(score.alias("score")).agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all"))
    threshold, right, every = None, 0, 0
    for row in sorted(judged.collect(), key=lambda r: -r["score"]):  # at most 1001 scores
        right, every = right + row["right"], every + row["all"]
        if right >= PRECISION * every:
            threshold = row["score"]
    if threshold is None:
        return None
    asked = vectors.transform(_features(spans.where("not span.valid")))
    return learner.fit(known).transform(asked).where(score >= max(threshold, 0.5)).select("doc_id", "text_hash", "span")


def find_private_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, text_hash, base, spans``, arrays of ``kind, start, end``.

    ``base`` are the spans that follow a format rule: e-mail addresses, IP addresses with parts up
    to 255, card numbers of 16 to 19 digits that pass the Luhn test, and telephone numbers of 8 to
    15 digits after a plus sign.  ``spans`` adds what the boosted trees accept beside them.  Both
    are ordered by kind and place; places count code points and ends are exclusive.

    Null and empty texts have no spans, and repeated rows each get a row.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = [_spans(text, kind, *patterns) for kind, patterns in KINDS.items()] + [_spans(text, "phone", *LOOSE_PHONE, loose=True)]
    nothing = F.lit(None).cast("array<struct<kind:string,start:int,end:int,match:string,before:string,after:string,valid:boolean,loose:boolean>>")
    every = F.flatten(F.array(*[F.coalesce(k, nothing, F.array()) for k in kinds]))
    found = checkpointed(docs.select("doc_id", F.xxhash64(text).alias("text_hash"), every.alias("every")))
    place = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    based = found.select("doc_id", "text_hash", F.transform(F.filter("every", lambda s: s["valid"]), place).alias("base"))

    candidates = found.where(F.size("every") > 0).distinct().select("doc_id", "text_hash", "every", F.explode("every").alias("span"))
    clear = ~F.exists("every", lambda s: s["valid"] & (s["start"] < F.col("span.end")) & (s["end"] > F.col("span.start")))
    more = _accepted(candidates.where(F.col("span.valid") | clear).drop("every"))
    if more is None:
        return based.withColumn("spans", F.col("base"))
    extra = more.groupBy("doc_id", "text_hash").agg(F.collect_set(place(F.col("span"))).alias("extra"))
    joined = based.join(extra, (based.doc_id.eqNullSafe(extra.doc_id)) & (based.text_hash == extra.text_hash), "left").select(based["*"], "extra")
    order = F.create_map(*[F.lit(x) for pair in zip(KINDS, range(len(KINDS))) for x in pair])
    ranked = F.transform(F.concat("base", "extra"), lambda s: F.struct(order[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return joined.withColumn("spans", F.when(F.col("extra").isNull(), F.col("base")).otherwise(F.transform(F.array_sort(ranked), place))).drop("extra")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets."""
    found = find_private_data(docs).where(F.size("spans") > 0).select("doc_id", F.col("text_hash").alias("of_text"), "spans").distinct()
    by_place = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(done: Column, s: Column) -> Column:
        fresh = F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out"))

    clean = F.aggregate(by_place, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    rows = docs.select(F.col("doc_id").alias("id"), "text", whole_row(docs))
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("text") == F.col("of_text")), "left")
    return joined.select(row_columns(docs, text=F.when(F.col("spans").isNull(), F.col("text")).otherwise(clean)))


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every stored document."""
    found = find_private_data(scan_table(spark, tables_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
