"""Jobs over a delivery of result lines: duplicates, lateness, sampling, identity checks,
and merging re-sent results into the stored model.

A line's result is resolved to a stored event by its event name, sport and edition;
only names that identify exactly one stored event resolve. For each resolved
(athlete, event) the latest line wins (at equal times the greatest medal text).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.cleaning import CLEAN_LINES_SQL, clean_lines
from podium.operators.joins import lookup_join, materialize
from podium.operators.keys import numbered_values
from podium.plans import reports
from podium.plans.normalise import build_model
from podium.plans.validation import quarantine_reason
from podium.schema import CSV_FIELDS
from podium.sources.store import Model, commit_tables, read_table

EDITION = ["year", "season", "city"]
DAY_MICROS = 86_400_000_000
LATE_AFTER_DAYS = 30
SEEDS_AT_ONCE = 8


def dedupe_lines(flat: DataFrame) -> DataFrame:
    """One row per distinct set of the fifteen cleaned fields (NULLs equal), with the
    src_file and delivered_at of its first delivery and ``copies``, the lines that carried it.

    Aggregated map-side first, so a line repeated many times costs one partial row per task. Tasks sort their
    lines for that; numbers stand for the texts of teams and events, which are few, so that a line takes little memory.
    """
    team = ["team", "noc"]
    event = ["sex", "games", *EDITION, "sport", "event", "medal"]
    flat = materialize(flat)
    teams, events = numbered_values(flat, team, "team_number"), numbered_values(flat, event, "event_number")
    lines = flat
    for table, columns in ((teams, team), (events, event)):
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
        lines = lines.join(table.withColumnsRenamed({c: f"_{c}" for c in columns}), same)
    first = F.min(F.struct("delivered_at", "src_file")).alias("first")
    kept = [c for c in CSV_FIELDS if c not in (*team, *event)]
    grouped = lines.groupBy(*kept, "team_number", "event_number").agg(first, F.count(F.lit(1)).alias("copies"))
    named = grouped.join(teams, "team_number").join(events, "event_number")
    return named.select(*CSV_FIELDS, "first.src_file", "first.delivered_at", "copies")


DEDUPE_LINES_SQL = f"""
SELECT {", ".join(CSV_FIELDS)}, arg_min(src_file, (delivered_at, src_file)) AS src_file,
       min(delivered_at) AS delivered_at, count(*) AS copies
FROM ({CLEAN_LINES_SQL})
GROUP BY ALL
"""


def late_lines(flat: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Lines delivered more than ``days`` x 24 hours after the first line of their edition.

    The first delivery per edition (NULLs equal) is a small aggregate joined back to the
    lines; it is broadcast when its size allows, so the lines are never shuffled by edition.
    """
    firsts = flat.groupBy(*EDITION).agg(F.min("delivered_at").alias("first_at"))
    joined = lookup_join(flat, firsts, EDITION, null_safe=True)
    gap = F.unix_micros(F.col("delivered_at")) - F.unix_micros(F.col("first_at"))
    return joined.where(gap > days * DAY_MICROS).select(
        *EDITION, "id", "event", "src_file", "delivered_at",
        ((gap - F.pmod(gap, F.lit(DAY_MICROS))) / DAY_MICROS).cast("int").alias("days_late"),
    )


LATE_LINES_SQL = f"""
WITH flat AS ({CLEAN_LINES_SQL}),
firsts AS (SELECT year, season, city, min(delivered_at) AS first_at FROM flat GROUP BY ALL)
SELECT f.year, f.season, f.city, f.id, f.event, f.src_file, f.delivered_at,
       CAST((epoch_us(f.delivered_at) - epoch_us(x.first_at)) // {DAY_MICROS} AS INTEGER) AS days_late
FROM flat f JOIN firsts x
  ON f.year IS NOT DISTINCT FROM x.year AND f.season IS NOT DISTINCT FROM x.season
 AND f.city IS NOT DISTINCT FROM x.city
WHERE epoch_us(f.delivered_at) - epoch_us(x.first_at) > {LATE_AFTER_DAYS} * {DAY_MICROS}
"""


def sample_lines_by_edition(raw: DataFrame, fraction: float = 0.01, seed: int = 20170102) -> DataFrame:
    """Keep each delivered line independently with probability ``fraction``, for every edition
    within 4 standard deviations and 1 line of its expected number.

    ``raw`` reads delivery files; a line is drawn by a hash of the seed, its file and its row
    in it, so the same files give the same lines however Spark splits them. Each edition
    takes the first of the seeds ``seed``, ``seed + 1``, ... that keeps it within the bound.
    """
    file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    place = raw.select("*", F.struct(file.alias("file"), row.alias("row")).alias("place"))
    lines = clean_lines(place, keep=("place",))
    bound = 4 * F.sqrt(F.col("n") * fraction * (1 - fraction)) + 1

    def drawn(s: int | Column) -> Column:
        share = F.pmod(F.xxhash64(F.lit(s) if isinstance(s, int) else s, "place"), F.lit(1 << 40))
        return share < int(fraction * (1 << 40))

    chosen = None
    for first in count(seed, SEEDS_AT_ONCE):
        seeds = range(first, first + SEEDS_AT_ONCE)
        kept = [F.count_if(drawn(s)).alias(f"kept_{s}") for s in seeds]
        counts = lines.groupBy(*EDITION).agg(F.count(F.lit(1)).alias("n"), *kept)
        fits = [F.when(F.abs(F.col(f"kept_{s}") - F.col("n") * fraction) <= bound, F.lit(s)) for s in seeds]
        found = counts.select(*EDITION, F.coalesce(*fits).alias("seed"))
        if chosen is not None:  # editions that fitted before keep their seed
            earlier = chosen.withColumnRenamed("seed", "earlier")
            found = lookup_join(found, earlier, EDITION, null_safe=True).select(
                *EDITION, F.coalesce("earlier", "seed").alias("seed")
            )
        chosen = materialize(found)
        if chosen.where(F.col("seed").isNull()).isEmpty():
            break
    return lookup_join(lines, chosen, EDITION, null_safe=True).where(drawn(F.col("seed"))).drop("seed", "place")


def athlete_identity_conflicts(flat: DataFrame, athletes: DataFrame) -> DataFrame:
    """Delivered (id, name, sex) whose id is stored with another name or sex (NULLs as values)."""
    triples = flat.where(F.col("id").isNotNull()).groupBy("id", "name", "sex").agg(F.count(F.lit(1)).alias("n"))
    stored = athletes.select(
        F.col("athlete_id").alias("id"), F.col("name").alias("stored_name"), F.col("sex").alias("stored_sex")
    )
    same = F.col("name").eqNullSafe(F.col("stored_name")) & F.col("sex").eqNullSafe(F.col("stored_sex"))
    return triples.join(stored, "id").where(~same).select(
        F.col("id").alias("athlete_id"), "name", "sex", "stored_name", "stored_sex", "n"
    )


ATHLETE_IDENTITY_CONFLICTS_SQL = f"""
SELECT f.id AS athlete_id, f.name, f.sex, a.name AS stored_name, a.sex AS stored_sex, count(*) AS n
FROM ({CLEAN_LINES_SQL}) f JOIN athletes a ON a.athlete_id = f.id
WHERE f.name IS DISTINCT FROM a.name OR f.sex IS DISTINCT FROM a.sex
GROUP BY f.id, f.name, f.sex, a.name, a.sex
"""


def event_lookup(model: Model) -> DataFrame:
    """Stored events by natural name (event, sport, year, season, city), only names that
    identify exactly one event. Built from the small reference tables."""
    events = (
        model.sport_events.select(F.col("event_name").alias("event"), "sport_id", "game_id", "event_id")
        .join(model.sports.select("sport_id", F.col("name").alias("sport")), "sport_id")
        .join(model.games.select("game_id", *EDITION), "game_id")
    )
    return (
        events.groupBy("event", "sport", *EDITION)
        .agg(F.count(F.lit(1)).alias("k"), F.min("event_id").alias("event_id"))
        .where(F.col("k") == 1)
        .drop("k")
    )


def resolve_lines(flat: DataFrame, model: Model) -> tuple[DataFrame, DataFrame]:
    """(resolved lines with athlete_id and event_id, unresolved lines)."""
    lookup = event_lookup(model)
    keys = ["event", "sport", *EDITION]
    with_id = flat.where(F.col("id").isNotNull())
    resolved = with_id.join(lookup, keys).withColumn("athlete_id", F.col("id"))
    unresolved = flat.join(lookup, keys, "left_anti").unionByName(
        flat.where(F.col("id").isNull()).join(lookup, keys, "left_semi")
    )
    return resolved, unresolved


def latest_medals(resolved: DataFrame) -> DataFrame:
    """Per resolved (athlete_id, event_id): the medal of its latest line; at equal times the
    greatest medal text, NULL lowest."""
    latest = F.max(F.struct("delivered_at", "medal")).alias("latest")
    return resolved.groupBy("athlete_id", "event_id").agg(latest).select(
        "athlete_id", "event_id", F.col("latest.medal").alias("medal")
    )


_RESOLVED_SQL = f"""
WITH flat AS ({CLEAN_LINES_SQL}),
ev AS (SELECT e.event_name AS event, s.name AS sport, g.year, g.season, g.city, min(e.event_id) AS event_id
       FROM sport_events e JOIN sports s ON s.sport_id = e.sport_id JOIN games g ON g.game_id = e.game_id
       GROUP BY ALL HAVING count(*) = 1),
latest AS (
  SELECT athlete_id, event_id, medal FROM (
    SELECT f.id AS athlete_id, ev.event_id, f.medal,
           row_number() OVER (PARTITION BY f.id, ev.event_id ORDER BY f.delivered_at DESC, f.medal DESC NULLS LAST) AS k
    FROM flat f JOIN ev ON f.event = ev.event AND f.sport = ev.sport AND f.year = ev.year
      AND f.season = ev.season AND f.city = ev.city
    WHERE f.id IS NOT NULL)
  WHERE k = 1)
"""


def merge_results(flat: DataFrame, model: Model) -> DataFrame:
    """Stored results merged with a delivery: stored rows of pairs the delivery does not
    resolve, unchanged, plus one row per resolved pair with its latest medal."""
    latest = latest_medals(resolve_lines(flat, model)[0])
    kept = model.athlete_event_medal.join(latest.select("athlete_id", "event_id"), ["athlete_id", "event_id"], "left_anti")
    return kept.select("athlete_id", "event_id", "medal").unionByName(latest)


NEW_ATHLETES_SQL = f"""
SELECT athlete_id, name, sex FROM (
  SELECT id AS athlete_id, name, sex,
         row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC, name DESC NULLS LAST, sex DESC NULLS LAST) AS k
  FROM ({CLEAN_LINES_SQL})
  WHERE id IS NOT NULL AND id NOT IN (SELECT athlete_id FROM athletes WHERE athlete_id IS NOT NULL))
WHERE k = 1
"""


UPSERT_DELIVERY_SQL = (
    _RESOLVED_SQL
    + """
SELECT r.athlete_id, r.event_id, r.medal FROM athlete_event_medal r
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.athlete_id = r.athlete_id AND l.event_id = r.event_id)
UNION ALL
SELECT athlete_id, event_id, medal FROM latest
"""
)


def medal_corrections(flat: DataFrame, model: Model) -> DataFrame:
    """Stored results whose medal the delivery changes: old and new medal per pair."""
    latest = latest_medals(resolve_lines(flat, model)[0]).withColumnRenamed("medal", "new_medal")
    stored = model.athlete_event_medal.select("athlete_id", "event_id", F.col("medal").alias("old_medal")).distinct()
    return (
        latest.join(stored, ["athlete_id", "event_id"])
        .where(~F.col("old_medal").eqNullSafe(F.col("new_medal")))
        .select("athlete_id", "event_id", "old_medal", "new_medal")
    )


MEDAL_CORRECTIONS_SQL = (
    _RESOLVED_SQL
    + """
SELECT DISTINCT l.athlete_id, l.event_id, r.medal AS old_medal, l.medal AS new_medal
FROM latest l JOIN athlete_event_medal r ON l.athlete_id = r.athlete_id AND l.event_id = r.event_id
WHERE r.medal IS DISTINCT FROM l.medal
"""
)


def result_history(flat: DataFrame, model: Model) -> DataFrame:
    """Which medal each (athlete, event) had from when to when: (athlete_id, event_id, medal,
    valid_from, valid_to), a row per longest period without a change.

    The stored medal comes first, with no ``valid_from``; then every delivery time sets the
    greatest medal text of its lines, NULL lowest. The last period has no ``valid_to``. Lines
    are reduced to one medal per delivery time before the periods are formed.
    """
    stored = model.athlete_event_medal.groupBy("athlete_id", "event_id").agg(F.max("medal").alias("medal"))
    delivered = (
        resolve_lines(flat, model)[0]
        .groupBy("athlete_id", "event_id", F.col("delivered_at").alias("valid_from"))
        .agg(F.max("medal").alias("medal"))
    )
    pair = Window.partitionBy("athlete_id", "event_id").orderBy(F.col("valid_from").asc_nulls_first())
    before = F.lag(F.struct("medal")).over(pair)
    return (
        delivered.unionByName(stored, allowMissingColumns=True)
        .withColumn("begins", ~before.eqNullSafe(F.struct("medal")))
        .where("begins")
        .select("athlete_id", "event_id", "medal", "valid_from", F.lead("valid_from").over(pair).alias("valid_to"))
    )


RESULT_HISTORY_SQL = f"""
WITH flat AS ({CLEAN_LINES_SQL}),
named AS (SELECT e.event_id, e.event_name, s.name AS sport, g.year, g.season, g.city,
                 count(*) OVER (PARTITION BY e.event_name, s.name, g.year, g.season, g.city) AS k
          FROM sport_events e JOIN sports s USING (sport_id) JOIN games g USING (game_id)),
steps AS (
  SELECT athlete_id, event_id, NULL AS since, max(medal) AS medal FROM athlete_event_medal GROUP BY ALL
  UNION ALL
  SELECT f.id, n.event_id, f.delivered_at, max(f.medal)
  FROM flat f JOIN named n ON n.k = 1 AND f.event = n.event_name AND f.sport = n.sport
   AND f.year = n.year AND f.season = n.season AND f.city = n.city
  WHERE f.id IS NOT NULL GROUP BY f.id, n.event_id, f.delivered_at),
changes AS (
  SELECT * FROM steps
  WINDOW w AS (PARTITION BY athlete_id, event_id ORDER BY since NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR medal IS DISTINCT FROM lag(medal) OVER w)
SELECT athlete_id, event_id, medal, since AS valid_from,
       lead(since) OVER (PARTITION BY athlete_id, event_id ORDER BY since NULLS FIRST) AS valid_to
FROM changes
"""


def new_athletes(flat: DataFrame, athletes: DataFrame) -> DataFrame:
    """Athletes whose delivered id is not stored yet, named as on their latest line
    (at equal times the greatest name and sex)."""
    latest = F.max(F.struct("delivered_at", "name", "sex")).alias("latest")
    delivered = flat.where(F.col("id").isNotNull()).groupBy("id").agg(latest)
    return (
        delivered.join(athletes.select(F.col("athlete_id").alias("id")), "id", "left_anti")
        .select(F.col("id").alias("athlete_id"), "latest.name", "latest.sex")
    )


def upsert_delivery(spark: SparkSession, flat: DataFrame, store: str, quarantine: str) -> DataFrame:
    """Merge a delivery into the model stored under ``store``.

    Unresolved lines are written to ``quarantine`` (replaced on rerun). Then the merged results and
    the athletes with new ids reach readers in one step. A rerun with the same delivery changes
    nothing. Returns the stored results after the merge.
    """
    model = Model.read(spark, store)
    resolve_lines(flat, model)[1].write.mode("overwrite").parquet(quarantine)
    added = materialize(new_athletes(flat, model.athletes))
    commit_tables(spark, store, {"athlete_event_medal": merge_results(flat, model)}, {"athletes": added})
    return read_table(spark, store, "athlete_event_medal")


def delivery_medal_table(flat: DataFrame) -> DataFrame:
    """The medal table straight from a delivery: build the model (keys not enforced,
    nothing stored) and report medals per committee code and games."""
    return reports.medal_table(build_model(flat))


def delivery_file_summary(raw: DataFrame, model: Model) -> DataFrame:
    """Per landing file: its lines, failing lines by first reason, late lines, and lines whose
    medal differs from the stored one of the same athlete and event.

    Each measure is counted per file on its own and the small counts are summed up.
    """
    reasons = ("bad_id", "bad_number", "no_year", "bad_medal", "too_long")
    counts = ("lines", *reasons, "late_lines", "medal_changes")
    flat = clean_lines(raw)
    tagged = quarantine_reason(raw).groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col("reason") == r).alias(r) for r in reasons]
    )
    late = late_lines(flat).groupBy("src_file").agg(F.count(F.lit(1)).alias("late_lines"))
    stored = model.athlete_event_medal.select("athlete_id", "event_id", F.col("medal").alias("stored")).dropDuplicates(
        ["athlete_id", "event_id"]
    )
    changed = (
        resolve_lines(flat, model)[0].join(stored, ["athlete_id", "event_id"])
        .where(~F.col("medal").eqNullSafe(F.col("stored")))
        .groupBy("src_file").agg(F.count(F.lit(1)).alias("medal_changes"))
    )
    parts = tagged.unionByName(late, allowMissingColumns=True).unionByName(changed, allowMissingColumns=True)
    return parts.groupBy("src_file").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
