"""Secrets in text: assigned values and long tokens, judged by a random forest that removes false positives.

Every value assigned to a name such as ``token`` or ``password`` is a finding,
whatever its length and characters, up to a blank or quote. So is every other run
of ``SHORTEST`` or more characters that a key or token could hold; a name and the
``=`` or ``:`` before a value are not part of it. The forest looks at its length, how often its kind of character
changes, how much of it common words of the corpus cover, whether it looks like a
path or address, and the words before it. It is trained on labelled findings, and
only what it takes for a secret is one. ``presumed_labels`` stands in for a reviewer
where there are none: a value assigned to a name such as ``token`` is a secret unless
it is made of words, and a token that nothing assigns is none. Where findings of only
one label exist, there is no forest and this rule decides. Dates, addresses without a
query, and references to where a value is kept (``os.environ[...]``, ``${NAME}``) are
never secrets.

Everything runs as DataFrame expressions and Spark ML, without Python workers. Null
and empty texts have no findings. Documents are kept whole: ``mask_secrets`` only
replaces what is judged a secret.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.sources.storage import Workspace
from viewtally.sources.tables import read_table

SHORTEST = 16
_RUN = "[A-Za-z0-9+/_.~-]"
#: Names that a secret is assigned to.
ASSIGNED = r"(?i)(api_?key|secret|token|passw(or)?d|pwd|credentials?|auth|bearer|private_?key|access_?key)"
#: The same and more as whole names, for values of any length: "author: ..." and "compass: ..." assign no secret.
_NAME = (
    r"(?:(?:api[_-]?|secret[_-]?|private[_-]?|access[_-]?)key|secret|token|passw(?:or)?ds?|pwd|credentials?"
    r"|bearer|(?<![A-Za-z])(?:auth(?:orization)?|pass(?:phrase|code)?))(?![A-Za-z])"
)
#: A secret's name, what assigns it, and an opening quote.
ASSIGNMENT = rf"(?i){_RUN}*{_NAME}{_RUN}*+[\"'`]?+\s*+[=:]++>?+\s*+[\"'`]?+(?:(?:bearer|basic|token)\s++)?+[\"'`]?+(?=[^\s\"'`])"
#: A named value with its name, or a long token; both start where a run of their characters starts.
FINDING = rf"(?<!{_RUN})(?:{ASSIGNMENT}[^\s\"'`]+|{_RUN}{{{SHORTEST},}}+(?:={{1,2}}(?!{_RUN}))?)"
#: Values that give nothing away: dates and times, addresses without credentials or a query, and references to variables.
HARMLESS = (
    r"^(?:\d{4}-\d\d?-\d\d?(?:T[\d:.+Z-]*)?|https?://[^\s?@]*"
    r"|(?i:os|process|env|environ|getenv|system|config|settings|secrets|self|vars?)[.(\[].*|[$%]?[{(<\[].*[})>\]]|\$[A-Za-z_]\w*)[,;.)}\]]*$"
)
#: Bound of the dictionary: the most frequent words of three to six letters.
DICTIONARY_WORDS = 400
#: Bound of the training sample, for each label.
TRAINED_FINDINGS = 20_000
FEATURES = ["length", "digits", "capitals", "changes", "covered", "path", "named", "assigned", "quoted", "harmless"]
MASK = "[secret]"


def common_words(documents: DataFrame, most: int = DICTIONARY_WORDS) -> list[str]:
    """The corpus's most frequent short words, by the number of times they occur."""
    words = documents.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{3,6}\b"), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most)
    return [row.word for row in top.collect()]


def _cut(text: Column) -> tuple[Column, Column]:
    """The findings of a text with their names, and the pieces around them: one more, in turns with the findings."""
    return F.split(text, FINDING, -1).alias("pieces"), F.regexp_extract_all(text, F.lit(FINDING), F.lit(0)).alias("matches")


def _name(match: Column) -> Column:
    """What stands before a named value: its name and assignment; empty for other findings."""
    return F.regexp_extract(match, f"^{ASSIGNMENT}", 0)


def findings(documents: DataFrame, dictionary: list[str]) -> DataFrame:
    """``doc_id, text_hash, place, candidate`` and the features of every finding; ``place`` counts a text's findings from 0."""
    found = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), *_cut(F.col("text")))
    each = F.transform(
        F.col("matches"),
        lambda match, i: F.struct(
            i.alias("place"), match.alias("match"),
            F.concat(F.coalesce(F.get("matches", i - 1), F.lit("")), F.get("pieces", i)).alias("before"),
        ),
    )
    found = found.select("doc_id", "text_hash", F.inline(each)).withColumn("name", _name(F.col("match")))
    found = found.withColumn("candidate", F.expr("substring(match, length(name) + 1)"))
    # The two words before, and what is written right before the candidate.
    words = F.split("before", r"[ \t-\r]+")
    lead = F.when(F.col("name") != "", F.col("name")).otherwise(F.array_join(F.slice(words, -F.least(F.size(words), F.lit(3)), 3), " "))
    found = found.withColumn("lead", lead)
    length = F.length("candidate")

    def share(pattern: str) -> Column:
        return F.regexp_count("candidate", F.lit(pattern)) / length

    changes = "(?<=[0-9])(?=[^0-9])|(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])"
    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    return found.select(
        "doc_id", "text_hash", "place", "candidate",
        length.cast("double").alias("length"),
        share("[0-9]").alias("digits"),
        share("[A-Z]").alias("capitals"),
        share(changes).alias("changes"),
        (1 - F.length(F.regexp_replace(F.lower("candidate"), known, "")) / length).alias("covered"),
        F.col("candidate").rlike(r"^[./~]|/.*/|\.(com|org|net|html?|php|png|jpg|js|css)\b").cast("double").alias("path"),
        ((F.col("name") != "") | F.col("lead").rlike(ASSIGNED)).cast("double").alias("named"),
        F.col("lead").rlike("[=:]").cast("double").alias("assigned"),
        F.col("lead").rlike("[\"'`]$").cast("double").alias("quoted"),
        F.col("candidate").rlike(HARMLESS).cast("double").alias("harmless"),
    )


def presumed_secret() -> Column:
    """Whether a finding is a named, assigned value not made of words. A short one with a capital and a full stop may be a word."""
    mixed = (F.col("length") >= SHORTEST) | (F.col("digits") > 0) | (F.col("changes") * F.col("length") > 2.5)
    return (F.col("harmless") == 0) & (F.col("named") > 0) & (F.col("assigned") > 0) & (F.col("covered") < 0.5) & (F.col("changes") > 0.1) & mixed


def presumed_labels(found: DataFrame) -> DataFrame:
    """Label findings without a reviewer: 1 for presumed secrets, 0 where nothing is assigned or words are."""
    harmless = (F.col("harmless") > 0) | (F.col("assigned") == 0) | (F.col("covered") >= 0.5)
    return found.withColumn("label", F.when(presumed_secret(), 1.0).when(harmless, 0.0)).where("label IS NOT NULL")


def train(labelled: DataFrame, most: int = TRAINED_FINDINGS) -> PipelineModel | None:
    """Fit the forest to at most ``most`` findings of each ``label``; None if there are not both kinds."""
    turn = F.xxhash64("doc_id", "place", "candidate")
    sample = [labelled.where(F.col("label") == label).orderBy(turn).limit(most) for label in (0.0, 1.0)]
    if any(part.isEmpty() for part in sample):
        return None
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=40, maxDepth=6, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="_features"), forest]).fit(sample[0].unionAll(sample[1]))


def judge(found: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``doc_id, text_hash, place, candidate, score, secret``: how likely each finding is real; without a model, by the presumption."""
    if model is None:
        scored = found.withColumn("score", presumed_secret().cast("double"))
    else:
        scored = model.transform(found).withColumn("score", F.when(F.col("harmless") > 0, 0.0).otherwise(vector_to_array("probability")[1]))
    return scored.select("doc_id", "text_hash", "place", "candidate", "score", (F.col("score") >= 0.5).alias("secret"))


def scan(documents: DataFrame, work: Workspace) -> DataFrame:
    """Find and judge every named value and long token of the documents; intermediate tables go to ``work``."""
    documents = documents.select("doc_id", "text")
    found = work.table(findings(documents, common_words(documents)), "findings")
    return judge(found, train(presumed_labels(found)))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every finding with its score, the candidate as a digest so that the report gives no secret away."""
    with Workspace(spark, "secrets") as work:
        judged = scan(read_table(spark, tables_dir, "documents"), work).drop("text_hash")
        return judged.withColumn("candidate", F.sha2("candidate", 256)).withColumnRenamed("candidate", "candidate_sha256").checkpoint()


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The documents with every secret in their text replaced where it stands; other columns stay."""
    with Workspace(documents.sparkSession, "secrets") as work:
        # By text as well as id: ids may be missing or repeated.
        judged = scan(documents, work).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        judged = judged.agg(F.array_sort(F.collect_set(F.struct("place", "secret"))).alias("_judged"))
        judged = judged.where(F.exists("_judged", lambda finding: finding.secret)).checkpoint()
    pieces, matches = _cut(F.col("text"))

    def masked(part: Column) -> Column:
        match = F.when(part._judged.secret, F.concat(_name(part.matches), F.lit(MASK))).otherwise(part.matches)
        return F.concat(part.pieces, F.coalesce(match, F.lit("")))

    text = F.array_join(F.transform(F.arrays_zip(pieces, matches, "_judged"), masked), "")
    # Packed, so that no column of the documents clashes with those of the judgement.
    packed = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("own_id"), "text")
    joined = packed.join(judged, F.col("own_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    masked_text = F.when(F.col("_hash").isNull(), F.col("text")).otherwise(text)
    return joined.select(*[masked_text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in documents.columns])
