"""Inpatients who come back soon, at whichever hospital."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcycle.functions.keys import qualify_key
from revcycle.operators.quality import current_clean
from revcycle.plans import gold as G
from revcycle.plans import persons

WITHIN_DAYS = 30


def readmissions_of(silver_encounters: DataFrame, master_index: DataFrame, within: int = WITHIN_DAYS) -> DataFrame:
    """Every inpatient stay with the days to the person's next stay on a later
    date, whether that is at most ``within`` days, and whether any stay of that
    date is at another hospital than this one. Days run from admission to
    admission. Patients whom ``master_index`` does not know count as persons."""
    stays = (current_clean(silver_encounters)
             .filter(F.col("EncounterDate").isNotNull() & (F.lower(F.trim("EncounterType")) == "inpatient"))
             .select("EncounterID", "EncounterDate", "Datasource", qualify_key("PatientID", "Datasource").alias("patient_key"))
             .join(master_index.select("patient_key", "person_id"), "patient_key", "left")
             .withColumn("person_id", F.coalesce("person_id", "patient_key")))
    # One row per person and date, with a hospital named once however many stays there are.
    dates = stays.groupBy("person_id", "EncounterDate").agg(F.collect_set("Datasource").alias("sites"))
    in_order = Window.partitionBy("person_id").orderBy("EncounterDate")
    dates = dates.select("person_id", "EncounterDate", F.lead("EncounterDate").over(in_order).alias("next_date"),
                         F.lead("sites").over(in_order).alias("next_sites"))
    days = F.datediff("next_date", "EncounterDate")
    return stays.join(dates, ["person_id", "EncounterDate"]).select(
        "EncounterID", "person_id", "EncounterDate", days.alias("days_to_next"), F.coalesce(days <= within, F.lit(False)).alias("readmitted"),
        F.exists("next_sites", lambda site: site != F.col("Datasource")).alias("other_hospital"))


def readmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient stays of both hospitals and whether the person was admitted again within 30 days."""
    return readmissions_of(G.first_load_encounters(spark, source_dir), persons.patient_master_index(spark, source_dir))
