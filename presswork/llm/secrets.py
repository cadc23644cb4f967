"""Find credentials in texts and drop the look-alikes with a random forest.

A candidate is a run of at least twelve key characters that has letters and
digits, or any value that a credential word names with = or a colon. Most of
them are no secrets: host names, file names, checksums, ids, plain words.
The forest judges each by its length, its changes between kinds of characters,
how much of it is dictionary words, whether it lies in a path or an address,
and the words beside it. All of it is SQL expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = r"(?<![\w+/~.-])(?=[A-Za-z_+/~.-]*[0-9])(?=[0-9_+/~.-]*[A-Za-z])[\w+/~.-]{12,}={0,2}"

# Words that name a credential, and words that name a harmless reference.
CREDENTIAL_WORDS = "password|passwd|pwd|secret|token|api.?key|access.?key|private.?key|credential|bearer|auth|key"
REFERENCE_WORDS = "commit|revision|sha1|sha256|md5|checksum|digest|hash|uuid|guid|version|file|image|order|invoice|sample|example|build|isbn|serial"
# A value in quotes may have spaces; one without ends before closing marks and before the next field of an address.
NAMED = (
    rf"""(?<=[=:]\s{{0,3}}["']?)(?<=(?i:(?<![a-z])(?:{CREDENTIAL_WORDS}))["']?\s{{0,3}}[=:]\s{{0,3}}["']?)"""
    rf"""(?!(?i:[\w-]{{0,30}}(?:{CREDENTIAL_WORDS}))["']?\s{{0,3}}[=:])"""
    r"""(?:(?<=")[^"\n]+(?=")|(?<=')[^'\n]+(?=')|(?!["'])(?:(?!&\w+=)\S)*[^\s,;.)\]}"'>])"""
)
CANDIDATE = f"(?:{NAMED}|{KEY})"
# Frequent parts of names, hosts, files and placeholders.
DICTIONARY = (
    "example|sample|test|demo|mail|www|http|html|index|image|photo|report|final|draft|page|file|data|user|admin|"
    "server|client|version|release|build|backup|config|local|host|your|here|change|dummy|summer|winter|project|"
    "document|invoice|order|chapter|section|january|february|march|april|june|july|august|september|october|"
    "november|december|monday|friday|com|org|net|pdf|jpg|png|txt|the|and|for|with|"
    "required|optional|none|null|true|false|unknown|value|string|invalid|expired|missing|changed|enabled|disabled|password|token|secret"
)

FEATURES = ["length", "transitions", "case_changes", "variety", "dictionary", "hex", "path", "address", "credential", "reference", "assigned"]


def with_features(found: DataFrame) -> DataFrame:
    """Add the forest's features to findings of (before, candidate, after)."""
    c, length = F.col("candidate"), F.length("candidate")
    share = lambda pattern: F.regexp_count(c, F.lit(pattern)) / length
    near = F.lower(F.concat_ws(" ", "before", "after"))
    marks = {
        "length": length.cast("double"),
        "transitions": share(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_changes": share(r"[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "variety": F.size(F.array_distinct(F.split(c, ""))) / F.least(length, F.lit(24)),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(c), DICTIONARY, "")) / length,
        "hex": c.rlike("^[0-9a-fA-F]+$").cast("double"),
        "path": share(r"[/.-]"),
        "address": F.col("before").rlike(r"[@/\\]\S*$").cast("double"),
        "credential": F.lower("before").rlike(f"(?<![a-z])({CREDENTIAL_WORDS})(?![a-z])").cast("double"),
        "assigned": F.col("before").rlike(r"""[=:]\s*["']?$""").cast("double"),
        "reference": near.rlike(f"(?<![a-z])({REFERENCE_WORDS})(?![a-z])").cast("double"),
    }
    return found.withColumns(marks)


def labelled_findings(spark: SparkSession, rows: int = 3600) -> DataFrame:
    """Labelled findings to train on: (before, candidate, after, secret).

    Every value is invented: keys are cut from hashes of the row number and the
    words beside them are drawn from short lists.
    """
    i = F.col("id")
    sha = F.sha2(i.cast("string"), 256)
    code = F.translate(F.base64(F.unhex(sha)), "+/=", "")
    pick = lambda seed, *words: F.element_at(F.array(*map(F.lit, words)), (F.pmod(F.hash(F.lit(seed), i), F.lit(len(words))) + 1).cast("int"))
    size = lambda least, most: (F.pmod(F.hash(F.lit(least * most), i), F.lit(most - least + 1)) + least).cast("int")
    plain = pick(1, "over the ", "and then ", "was on ", "de la ", "", "in der ", "of them, ")
    named = F.concat(pick(2, "set ", "the ", "my ", ""), pick(3, "password", "token", "secret", "api_key", "access key", "key", "pwd"), pick(4, "=", ": ", ' = "', ' is "', "='"))
    refers = F.concat(pick(5, "see ", "at ", "the ", ""), pick(6, "commit ", "md5 ", "checksum: ", "uuid ", "sha256:", "revision ", "order ", "build ", "file "))
    word = pick(7, "report", "image", "chapter", "backup", "invoice", "release", "summer", "project", "house", "garden")
    assigned = F.concat(pick(14, "set ", "the ", "my ", ""), pick(15, "password", "token", "secret", "api_key", "key", "pwd"), pick(16, "=", ": ", ' = "', "='"))
    some = lambda seed: pick(seed, "horse", "battery", "staple", "purple", "monkey", "dragon", "river", "hunter", "coffee", "window", "tr0ub4dor", "Zebra")
    letters = F.translate(code, "0123456789", "")
    dashed = F.concat_ws("-", *[F.substring(sha, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    cut = lambda text, n: F.substring(text, F.lit(1), n)
    kinds: list[tuple[Column, Column, bool]] = [
        (named, cut(sha, size(16, 64)), True),
        (named, cut(code, size(14, 40)), True),
        (plain, F.concat(F.lit("AKIA"), F.upper(cut(code, F.lit(16)))), True),
        (plain, F.concat(pick(8, "ghp_", "sk-", "xoxb-", "glpat-"), cut(code, size(20, 40))), True),
        (named, F.concat(F.lit("AKIA"), F.upper(cut(code, F.lit(16)))), True),
        (plain, cut(code, size(30, 42)), True),
        (refers, cut(sha, size(32, 64)), False),
        (refers, dashed, False),
        (plain, dashed, False),
        (F.concat(plain, word, F.lit("@")), F.concat(pick(9, "mail", "host", "mx"), size(1, 99), F.lit(".example."), pick(10, "com", "org", "net")), False),
        (F.concat(plain, F.lit("https://")), F.concat(F.lit("www."), word, size(1, 99), F.lit(".example.com/"), word), False),
        (plain, F.concat(word, F.lit("-"), size(2000, 2030), F.lit("-"), pick(11, "final.pdf", "draft.txt", "photo.jpg", "v2.html")), False),
        (plain, F.concat(size(2000, 2030), F.lit("-03-"), size(10, 28), F.lit("T"), size(10, 23)), False),
        (named, pick(12, "your-key-here-123", "example-token-1", "xxxxxxxxxxxx1234", "changeme12345", "test-password-1"), False),
        (plain, F.concat(word, word, size(1, 9999)), False),
        (plain, F.concat(F.lit("version-"), size(1, 9), F.lit("."), size(1, 20), F.lit("."), size(1, 99), F.lit("-beta")), False),
        (assigned, F.concat(some(17), pick(18, "&", "!", "", "#", "$", ""), size(1, 999)), True),
        (assigned, F.concat_ws(" ", some(19), some(20), some(21), some(22)), True),
        (assigned, F.concat_ws("-", some(23), some(24), some(25)), True),
        (assigned, cut(letters, size(8, 32)), True),
        (assigned, cut(code, size(6, 12)), True),
        (assigned, pick(26, "required", "none", "null", "true", "false", "optional", "unknown", "value", "string", "invalid", "expired", "missing"), False),
        (assigned, pick(27, "********", "<password>", "your-password", "${TOKEN}", "changed", "the", "for", "enabled", "xxxxxxxx", "...", "example", "disabled"), False),
    ]
    kind = F.pmod(i, F.lit(len(kinds)))
    choose = lambda k: F.element_at(F.array(*[F.struct(b.alias("before"), c.cast("string").alias("candidate"), F.lit(s).alias("secret")) for b, c, s in k]), (kind + 1).cast("int"))
    after = pick(13, " and", " of the", '"', " for", "", " to")
    return spark.range(rows).select(choose(kinds).alias("f"), after.alias("after")).select("f.*", "after")


def fit(labelled: DataFrame, trees: int = 40, depth: int = 8) -> Model:
    """Train the forest on findings of (before, candidate, after, secret)."""
    marked = with_features(labelled).withColumn("label", F.col("secret").cast("double"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(marked).select("features", "label")
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5).fit(rows)


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of the texts of (doc_id, text), with the words beside it.

    The words before a candidate may be those after another one. Where nothing
    but marks stands between two candidates, the first one names the second.
    """
    some = docs.where(F.col("text").rlike(CANDIDATE))
    cut = some.select("doc_id", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("candidate"), F.split("text", CANDIDATE, -1).alias("gap"))
    cut = cut.select("doc_id", "candidate", "gap", F.slice("gap", F.lit(2), F.size("gap")).alias("next"), F.concat(F.array(F.lit("")), "candidate").alias("last"))
    each = cut.select("doc_id", F.posexplode(F.arrays_zip("candidate", "gap", "next", "last")).alias("number", "f")).select("doc_id", "number", "f.*")
    near = F.when(F.col("gap").rlike("[A-Za-z]"), F.col("gap")).otherwise(F.concat("last", "gap"))
    before = F.regexp_extract(F.substring(near, -150, 150), r"(?:\S{1,40}\s+){0,2}\S{0,60}$", 0)
    after = F.regexp_extract(F.substring("next", 1, 60), r"^\S{0,20}\s+\S{1,20}", 0)
    return each.where("candidate is not null").select("doc_id", "number", before.alias("before"), "candidate", after.alias("after"))


def judge(found: DataFrame, forest: Model) -> DataFrame:
    """Add ``probability``: how likely each finding is a secret."""
    marked = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(with_features(found))
    forest = forest.copy().setFeaturesCol("_features").setProbabilityCol("_p").setPredictionCol("").setRawPredictionCol("")
    scored = forest.transform(marked).withColumn("probability", vector_to_array("_p")[1])
    return scored.drop("_features", "_p", *FEATURES)


def document_secrets(spark: SparkSession, root: str, least: float = 0.5) -> DataFrame:
    """The secrets in the documents of the corpus folder ``root``.

    One row for each, with its number among its document's candidates. Only the
    first four characters of a secret are shown, at most a third of it, with a digest to compare it.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    judged = judge(candidates(docs), fit(labelled_findings(spark))).where(F.col("probability") >= least)
    return judged.select(
        "doc_id", "number", F.substring("candidate", F.lit(1), F.least(F.lit(4), F.floor(F.length("candidate") / 3)).cast("int")).alias("begins"), F.length("candidate").alias("length"),
        F.sha2("candidate", 256).alias("digest"), "probability",
    )
