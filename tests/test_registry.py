"""The registry merge reads its requests once, and copies of a request change nothing."""

from __future__ import annotations

from wardwatch.operators.registry import upsert_patients
from wardwatch.sources.tables import SCHEMAS


def test_requests_are_read_once(spark):
    """Patients and requests are made up for the test."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    patients = spark.createDataFrame([(7, "P-1", "Ann", 1, 2, "ICU", 1, None), (9, "P-9", None, None, None, "Ward A", None, None)], SCHEMAS["patients"])
    asked = [(1, 1, "P-1", "Ward A", 10), (2, 1, "P-1", "Ward B", 20), (3, 2, "P-1", None, 30), (3, 2, "P-1", None, 30)]
    requests = spark.createDataFrame(asked, "id long, user_id long, patient_uid string, ward string, at long")
    requests = requests.selectExpr("id", "user_id", "patient_uid", "ward", "timestamp_seconds(at) AS received_at").mapInPandas(
        counted, "id long, user_id long, patient_uid string, ward string, received_at timestamp"
    )
    found = upsert_patients(patients, requests).select("id", "patient_uid", "name", "ward", "user_id").collect()
    assert sorted(map(tuple, found)) == [(7, "P-1", "Ann", "Ward B", 1), (9, "P-9", None, "Ward A", None), (10, "P-1", None, "General Ward", 2)]
    assert read.value == len(asked)
