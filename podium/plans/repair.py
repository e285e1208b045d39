"""Rescue delivery lines that name a stored event, but in another spelling.

Loads compare text exactly, so ``london `` or ``GOLD`` loses a line. Such lines are found again by
comparing without letter case and outer white space; accents and inner blanks still count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.cleaning import CLEAN_LINES_SQL, clean_lines, text_to_integer
from podium.operators.joins import materialize
from podium.plans.delivery import event_lookup, latest_medals, new_athletes
from podium.schema import MEDALS, NO_MEDAL
from podium.sources.store import Model, commit_tables

EDITION = ["year", "season", "city"]
WORDS = (*MEDALS, NO_MEDAL)


def plain(text: Column | str) -> Column:
    """Text without letter case and white space at its ends."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def _tagged(flat: DataFrame, m: Model) -> DataFrame:
    """Every line with ``exact``, the event it names if it is usable as it is, ``event_id``, the one
    event it fits in any spelling, and ``word``, its medal as it should be spelt."""
    exact = materialize(event_lookup(m).withColumnRenamed("event_id", "exact"))
    names = (
        m.sport_events.select("event_id", "sport_id", "game_id", plain("event_name").alias("_event"))
        .join(m.sports.select("sport_id", plain("name").alias("_sport")), "sport_id")
        .join(m.games.select("game_id", F.col("year").alias("_year"), *[plain(c).alias(f"_{c}") for c in ("season", "city")]), "game_id")
    )
    key = ["_event", "_sport", "_year", "_season", "_city"]
    fits = names.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min("event_id").alias("event_id")).where("n = 1").drop("n")
    word = F.coalesce(*[F.when(plain("medal") == word.lower(), word) for word in WORDS])
    year = F.coalesce("year", text_to_integer(F.substring_index("games", " ", 1), "int"))
    lines = flat.withColumns({f"_{c}": plain(c) for c in ("event", "sport", "season", "city")} | {"_year": year, "word": word})
    lines = lines.join(exact, ["event", "sport", *EDITION], "left").join(materialize(fits), key, "left")
    spelt = F.col("medal").isNull() | F.col("medal").isin(*WORDS)
    return lines.withColumn("exact", F.when(F.col("id").isNotNull() & spelt, F.col("exact")))


def _repaired() -> Column:
    known = F.col("medal").isNull() | F.col("word").isNotNull()
    return F.col("exact").isNull() & F.col("id").isNotNull() & F.col("event_id").isNotNull() & known


def repair_lines(flat: DataFrame, m: Model) -> DataFrame:
    """The lines that become usable by repair: (athlete_id, event_id, medal, src_file, delivered_at)."""
    return _tagged(flat, m).where(_repaired()).select(
        F.col("id").alias("athlete_id"), "event_id", F.col("word").alias("medal"), "src_file", "delivered_at"
    )


def repair_delivery(spark: SparkSession, raw: DataFrame, store: str, beyond: str) -> DataFrame:
    """Merge the results of repaired lines into the model under ``store``; returns the repaired lines.

    A usable line of the same result counts too, so the latest of all wins. Athletes that the
    store lacks are added. Lines that stay unusable are written to ``beyond`` as delivered.
    """
    m = Model.read(spark, store)
    tagged = materialize(_tagged(clean_lines(raw.withColumn("line", F.struct(*raw.columns)), keep=("line",)), m))
    tagged.where(F.col("exact").isNull() & ~_repaired()).select("line.*").write.mode("overwrite").parquet(beyond)
    repaired = tagged.where(_repaired()).withColumn("athlete_id", F.col("id"))
    usable = tagged.where(F.col("exact").isNotNull()).select(F.col("id").alias("athlete_id"), F.col("exact").alias("event_id"), "medal", "delivered_at")
    pair = ["athlete_id", "event_id"]
    rows = repaired.select(*pair, F.col("word").alias("medal"), "delivered_at")
    latest = materialize(latest_medals(rows.unionByName(usable.join(rows.select(*pair), pair, "left_semi"))))
    kept = m.athlete_event_medal.join(latest, pair, "left_anti").select(*pair, "medal")
    added = materialize(new_athletes(repaired, m.athletes))
    commit_tables(spark, store, {"athlete_event_medal": kept.unionByName(latest)}, {"athletes": added})
    return repaired.select(*pair, F.col("word").alias("medal"), "src_file", "delivered_at")


def _plain_sql(text: str) -> str:
    return f"lower(regexp_replace({text}, '^[ \\t\\n\\v\\f\\r]+|[ \\t\\n\\v\\f\\r]+$', '', 'g'))"


_GIVEN_YEAR_SQL = "TRY_CAST(CASE WHEN regexp_full_match(split_part(games, ' ', 1), '-?[0-9]+') THEN split_part(games, ' ', 1) END AS INTEGER)"

REPAIRED_LINES_SQL = f"""
WITH flat AS ({CLEAN_LINES_SQL}),
ev AS (SELECT e.event_id, e.event_name, s.name AS sport, g.year, g.season, g.city
       FROM sport_events e JOIN sports s USING (sport_id) JOIN games g USING (game_id)),
exact AS (SELECT event_name, sport, year, season, city FROM ev GROUP BY ALL HAVING count(*) = 1),
fits AS (SELECT {_plain_sql('event_name')} AS event_name, {_plain_sql('sport')} AS sport, year,
                {_plain_sql('season')} AS season, {_plain_sql('city')} AS city, min(event_id) AS event_id
         FROM ev GROUP BY 1, 2, 3, 4, 5 HAVING count(*) = 1),
words AS (SELECT unnest(['Gold', 'Silver', 'Bronze', 'No medal']) AS word)
SELECT f.id AS athlete_id, t.event_id, w.word AS medal, f.src_file, f.delivered_at
FROM flat f
JOIN fits t ON t.event_name = {_plain_sql('f.event')} AND t.sport = {_plain_sql('f.sport')}
  AND t.season = {_plain_sql('f.season')} AND t.city = {_plain_sql('f.city')} AND t.year = coalesce(f.year, {_GIVEN_YEAR_SQL})
LEFT JOIN words w ON lower(w.word) = {_plain_sql('f.medal')}
WHERE f.id IS NOT NULL AND (f.medal IS NULL OR w.word IS NOT NULL)
  AND NOT ((f.medal IS NULL OR f.medal IN (SELECT word FROM words)) AND EXISTS (
    SELECT 1 FROM exact x WHERE x.event_name = f.event AND x.sport = f.sport AND x.year = f.year
      AND x.season = f.season AND x.city = f.city))
"""
