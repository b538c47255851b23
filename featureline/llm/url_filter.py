"""URL filtering with curated rules and with rules mined from what those decide.

Curated rules allow or block a host with its subdomains, below a path. URLs that
they judge are labelled examples: FP-growth mines which combinations of URL tokens
go with a verdict, and combinations with enough support and confidence judge the
URLs that no curated rule fits. They are looked up through an inverted index: each
rule is posted under its rarest token, a URL meets the rules of its own tokens, and
the most confident one whose tokens it all has decides.
"""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.llm.storage import stored, work_folder
from featureline.sources.tables import read_table

# (verdict, host, start of the path)
CURATED = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
DEFAULT = "allow"
LEAST_SUPPORT = 0.005
LEAST_CONFIDENCE = 0.8

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_BIG = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_address(pages: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z in small letters) and ``path`` of each ``url``; both are
    empty when it is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract("url", _ADDRESS, k), F.lit(""))
    return pages.withColumn("host", F.translate(part(1), _BIG, _BIG.lower())).withColumn("path", part(2))


def with_rule(pages: DataFrame, curated=CURATED) -> DataFrame:
    """Adds the longest curated rule that fits host and path, and its verdict, or nulls."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(curated, key=lambda r: len(r[1] + r[2])):
        here = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        fits = F.when(here, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return pages.withColumn("fit", fits).select("*", "fit.rule", F.col("fit.verdict").alias("ruled")).drop("fit")


def with_tokens(pages: DataFrame) -> DataFrame:
    """Adds the distinct ``tokens`` of host and path: each label of the host, and each
    part of the path, where numbers count as one token."""
    labels = F.transform(F.filter(F.split("host", r"\."), lambda x: x != ""), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.filter(F.split("path", r"[/._-]+"), lambda x: x != ""),
                        lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"[0-9]+", "0")))
    return pages.withColumn("tokens", F.array_distinct(F.concat(labels, parts)))


def known_items(labelled: DataFrame, support: float) -> DataFrame:
    """The tokens of ``labelled`` that are frequent enough for a rule: ``token``, the ``item`` it
    counts as, whether all its URLs have one verdict (``pure``, else null), and their ``share``.

    Tokens that always occur together are one item, whatever their number: a long path would
    else bring every combination of its parts."""
    total = labelled.count()
    seen = (labelled.select("verdict", F.xxhash64("tokens").cast("decimal(38,0)").alias("url"), F.explode("tokens").alias("token"))
            .groupBy("token").agg(F.count("*").alias("n"), F.min("verdict").alias("least"), F.max("verdict").alias("most"), F.sum("url").alias("urls"))
            .where(F.col("n") >= support * total))
    pure = F.when(F.col("least") == F.col("most"), F.col("least"))
    together = seen.groupBy("n", "urls").agg(F.min("token").alias("item"))
    return seen.join(together, ["n", "urls"]).select("token", "item", pure.alias("pure"), (F.col("n") / F.lit(max(total, 1))).alias("share"))


def with_items(lists: DataFrame, known: DataFrame) -> DataFrame:
    """The ``items`` of each distinct list of ``tokens``. There are at most 1 / support
    known tokens for each token of a URL, so they go to every task."""
    return (lists.select("tokens").distinct().withColumn("token", F.explode("tokens")).join(F.broadcast(known), "token")
            .groupBy("tokens").agg(F.collect_set("item").alias("items")))


def mine_rules(labelled: DataFrame, known: DataFrame, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Association rules from items to ``verdict``: ``antecedent``, ``verdict``,
    ``confidence`` and ``support``. Support is the share of labelled URLs, so there
    are at most 1 / support rules for a number of items. A rule is left out when a
    part of its items gives the same verdict with at least its confidence: so items with
    a single verdict are rules alone, and only the others are combined."""
    alone = known.where("pure IS NOT NULL").select(F.array("item").alias("antecedent"), F.col("pure").alias("verdict"), F.lit(1.0).alias("confidence"),
                                                   F.col("share").alias("support")).distinct()
    mixed = with_items(labelled, known.where("pure IS NULL"))
    baskets = labelled.join(mixed, "tokens").select(F.array_append("items", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    # Support is a share of all labelled URLs, also of those without such items.
    n, total = baskets.count(), labelled.count()
    rules = FPGrowth(itemsCol="items", minSupport=min(support * total / max(n, 1), 1.0), minConfidence=confidence).fit(baskets).associationRules
    found = rules.where(F.startswith(F.col("consequent")[0], F.lit("verdict:"))).select(
        F.array_sort("antecedent").alias("antecedent"), F.expr("substring(consequent[0], 9)").alias("verdict"), "confidence",
        (F.col("support") * n / max(total, 1)).alias("support"))
    # The same rules under each of their items, to compare those that share one.
    posted = found.withColumn("item", F.explode("antecedent"))
    shorter = posted.select("item", F.col("antecedent").alias("part"), F.col("verdict").alias("same"), F.col("confidence").alias("sure"))
    beaten = (posted.join(shorter, "item").where("same = verdict AND sure >= confidence AND size(part) < size(antecedent)")
              .where(F.size(F.array_except("part", "antecedent")) == 0).select("antecedent", "verdict").distinct())
    return found.join(beaten, ["antecedent", "verdict"], "left_anti").unionByName(alone)


def judge(urls: DataFrame, rules: DataFrame, known: DataFrame) -> DataFrame:
    """The mined verdict of each distinct token list of ``urls``: ``tokens``,
    ``mined`` and ``confidence``. Ties go to more support, then to ``block``."""
    shares = known.groupBy("item").agg(F.max("share").alias("share"))
    index = (rules.withColumn("item", F.explode("antecedent")).join(shares, "item")
             .groupBy("antecedent", "verdict", "confidence", "support").agg(F.min_by("item", F.struct("share", "item")).alias("item")))
    return (with_items(urls, known).withColumn("item", F.explode("items")).join(index, "item")
            .where(F.size(F.array_except("antecedent", "items")) == 0)
            .groupBy("tokens").agg(F.max(F.struct("confidence", "support", "verdict")).alias("best"))
            .select("tokens", F.col("best.verdict").alias("mined"), "best.confidence"))


def filter_urls(pages: DataFrame, curated=CURATED, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """A ``verdict`` (allow or block) for every row of ``pages`` (``page_id``, ``url``):
    that of the curated ``rule`` that fits, else that of the mined rules with its
    ``confidence``, else allow. Also returns ``host`` and ``path``."""
    folder = work_folder(pages.sparkSession, "url-filter")
    urls = stored(with_tokens(with_rule(with_address(pages.select("page_id", F.col("url").cast("string").alias("url"))), curated)).drop("url"),
                  f"{folder}/urls")
    labelled = urls.where("ruled IS NOT NULL").select("tokens", F.col("ruled").alias("verdict"))
    rest = urls.where("ruled IS NULL")
    known = stored(known_items(labelled, support), f"{folder}/items")
    mined = judge(rest, stored(mine_rules(labelled, known, support, confidence), f"{folder}/rules"), known)
    return urls.join(mined, (urls.tokens == mined.tokens) & urls.ruled.isNull(), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "mined", F.lit(DEFAULT)).alias("verdict"), "confidence")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the url of every page of a tables folder."""
    return filter_urls(read_table(spark, tables_dir, "pages"))
