"""Judging URLs by a list of rules and, where none fits, by how they are spelt.

URLs that rules allow or block teach two character models, one of accepted and
one of rejected URLs. A model predicts each symbol from up to three symbols
before it. Its order varies: contexts seen often speak for themselves, rarer
ones lean on the next shorter context (Witten-Bell smoothing), and contexts
never seen leave everything to it. A URL's score is the difference of the two
log-likelihoods divided by its length.

Symbols come from a small alphabet, so both models fit in one table with a row
for every four symbols. Its size does not depend on the corpus, so it is sent to
all tasks, and only one short row for each URL is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexlore.session import stored

START = "^"
ALPHABET = START + "abcdefghijklmnopqrstuvwxyz0./-"  # 0 stands for every digit
SYMBOLS = len(ALPHABET) + 1  # one more for all other characters
ORDER = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SIDES = ("accepted", "rejected")
CALIBRATING = 5  # one host in so many sets the threshold instead of teaching the models


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Index of the longest rule that fits, or NULL; of equally long ones, that with the longer host."""
    order = sorted(range(len(rules)), key=lambda at: (-len(rules[at].name), -len(rules[at].host)))
    fits = [F.when(((host == rules[at].host) | host.endswith(f".{rules[at].host}")) & path.startswith(rules[at].path), F.lit(at)) for at in order]
    return F.coalesce(*fits, F.lit(None).cast("int"))


def spelt(rows: DataFrame) -> DataFrame:
    """Replaces ``url`` by ``gram``, with a row for each character: a number for it and the ``ORDER`` before it.

    Rows whose ``url`` is NULL or empty stay as one row with a NULL ``gram``.
    """
    text = F.translate(F.translate("url", UPPER, LOWER), "123456789", "0" * 9)
    length = F.length("url")
    placed = (rows.withColumn("url", F.concat(F.lit(START * ORDER), text)).withColumn("_length", length - ORDER)
              .withColumn("_at", F.explode_outer(F.when(F.col("_length") > 0, F.sequence(F.lit(1), "_length")))))
    codes = [F.instr(F.lit(ALPHABET), F.substring("url", F.col("_at") + step, 1)) for step in range(ORDER + 1)]
    return placed.withColumn("gram", reduce(lambda number, code: number * SYMBOLS + code, codes)).drop("url", "_length", "_at")


def _level(given: DataFrame, shorter: DataFrame | None, order: int) -> DataFrame:
    """Probability of each gram's last symbol after the others, for both models.

    ``given`` holds the counts of whole grams; shorter ones are their ends.
    """
    size = SYMBOLS ** (order + 1)
    counts = given.groupBy((F.col("gram") % size).alias("gram")).agg(*(F.sum(side).alias(side) for side in SIDES))
    context = F.floor(F.col("gram") / SYMBOLS)
    totals = counts.groupBy(context.alias("context")).agg(
        *(F.sum(side).alias(f"{side}_total") for side in SIDES), *(F.count_if(F.col(side) > 0).alias(f"{side}_kinds") for side in SIDES))
    every = (given.sparkSession.range(size).withColumnRenamed("id", "gram").join(counts, "gram", "left")
             .withColumn("context", context).join(totals, "context", "left"))
    if shorter is None:
        every = every.select("*", *(F.lit(1 / SYMBOLS).alias(f"{side}_shorter") for side in SIDES))
    else:
        every = every.join(shorter.select(F.col("gram").alias("_end"), *(F.col(f"{side}_chance").alias(f"{side}_shorter") for side in SIDES)),
                           F.col("gram") % (size // SYMBOLS) == F.col("_end"))

    def chance(side: str) -> Column:
        seen, total, kinds = (F.coalesce(name, F.lit(0)) for name in (side, f"{side}_total", f"{side}_kinds"))
        # A context that was never seen leaves everything to the shorter one.
        kinds = F.greatest(kinds, F.lit(1))
        return (seen + kinds * F.col(f"{side}_shorter")) / (total + kinds)
    return every.select("gram", *(chance(side).alias(f"{side}_chance") for side in SIDES))


def learn_ratios(taught: DataFrame) -> DataFrame:
    """Log ratio of both models for every ``gram``, from rows of ``url`` and ``allowed``."""
    counts = (spelt(taught.select("allowed", "url")).where("gram is not null").groupBy("gram")
              .agg(F.count_if("allowed").alias("accepted"), F.count_if(~F.col("allowed")).alias("rejected")))
    counts, chances = stored(counts, "url_grams"), None
    for order in range(ORDER + 1):
        chances = _level(counts, chances, order)
    return chances.select("gram", F.log(F.col("accepted_chance") / F.col("rejected_chance")).cast("float").alias("ratio"))


def with_score(rows: DataFrame, ratios: DataFrame) -> DataFrame:
    """Replaces ``url`` by ``score``: how much more it reads like accepted ones than like rejected ones, by character.

    The score is NULL for a NULL or empty ``url``.
    """
    # A URL's characters lie in one task, so they are summed before the shuffle.
    kept = [name for name in rows.columns if name != "url"]
    return (spelt(rows.withColumn("_row", F.monotonically_increasing_id())).join(F.broadcast(ratios), "gram", "left")
            .groupBy("_row", *kept).agg(F.avg("ratio").alias("score")).drop("_row"))


def calibrate(scored: DataFrame) -> float | None:
    """The score from which URLs are allowed that gives the fewest errors, each kind counted by its share.

    It lies halfway between the two scores that it parts. Scores are compared
    in hundredths, so few rows are left to sort. None where all labels agree.
    """
    steps = scored.groupBy(F.round("score", 2).alias("score")).agg(
        F.count_if("allowed").alias("accepted"), F.count_if(~F.col("allowed")).alias("rejected"))
    ascending, every = Window.orderBy("score"), Window.partitionBy()
    below = ascending.rowsBetween(Window.unboundedPreceding, -1)
    lost, caught = (F.coalesce(F.sum(side).over(below), F.lit(0)) / F.nullif(F.sum(side).over(every), F.lit(0)) for side in SIDES)
    middle = (F.col("score") + F.coalesce(F.lag("score").over(ascending), F.col("score"))) / 2
    best = (steps.select("score", middle.alias("middle"), F.round(lost + 1 - caught, 9).alias("errors"))
            .where("errors is not null").orderBy("errors", "score").first())
    return None if best is None else best.middle


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page's ``url``.

    The longest rule that fits decides; ``rule`` names it. Any other URL gets a
    ``score``, and is allowed if it reaches a threshold set on URLs of hosts
    that did not teach the models. The models learn each distinct URL that a
    rule decides once. If rules allow none or block none of those that set the
    threshold, every other URL is allowed, as are NULL and empty URLs. Rows with
    equal ids are all kept; other columns are ignored. Rules become one
    expression, so their list should stay within some hundreds.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    at = fitting_rule(F.col("host"), F.col("path"), rules)
    known = F.when(at.isNull(), F.lit(None).cast("boolean"))
    names = F.lit(None).cast("string")
    for place, rule in enumerate(rules):
        known, names = known.when(at == place, F.lit(rule.allow)), F.when(at == place, F.lit(rule.name)).otherwise(names)
    judged = split.withColumn("rule", names).withColumn("allowed", known)
    taught = stored(judged.where("allowed is not null").select("url", "host", "allowed").distinct(), "taught_urls")
    calibrating = F.pmod(F.xxhash64("host"), F.lit(CALIBRATING)) == 0
    ratios = stored(learn_ratios(taught.where(~calibrating)), "url_ratios")
    least = calibrate(with_score(taught.where(calibrating).select("url", "allowed"), ratios))
    scored = with_score(judged.withColumn("url", F.when(F.col("allowed").isNull(), F.col("url"))), ratios)
    passes = F.lit(True) if least is None else F.coalesce(F.col("score") >= least, F.lit(True))
    return scored.select("page_id", "host", "path", "rule", F.when(F.coalesce("allowed", passes), "allow").otherwise("block").alias("verdict"), "score")
