import datetime as dt
import subprocess
import sys
from pathlib import Path

import pytest

from strataforge import presets

# Made-up subscriber numbers and salts for the tests.
KEY = "6281400000001"
SALTED = "7e0f6e2d88e706b86c2955b7e37390d62fc9568a731e279926970f25c7a1de4b"
UNSALTED = "20b976ab9b2bfd8aa40667a4a32592d0a2b11de3f4f1e898bdbf73947c0ff314"


def _sample(spark):
    rows = [
        (KEY, "3201014101900001", "brand_a", "Kab. A", "P1", "Student", "18-24", "Low", "Low", "SES A"),
        (None, "3201014101900002", "brand_a", None, "P1", "Student", "18-24", "Low", "Low", None),
        ("6289500000002", "3201014101900003", "brand_b", 'Kota "B", Utara', "P2", "Gamer", "55+", "Upper Med", "Med", "SES C"),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in presets.UNIVERSE_COLUMNS))


def test_salt_in_no_event_log(workdir):
    # A session of its own, since the event log can't be switched on later. The salt is made up.
    script = (
        "from pyspark.sql import SparkSession\n"
        "from strataforge.plans import handoff\n"
        "from tests.test_handoff import _sample\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false')"
        f".config('spark.eventLog.enabled', 'true').config('spark.eventLog.compress', 'false').config('spark.eventLog.dir', 'file://{workdir}').getOrCreate()\n"
        f"rows = handoff.write_pseudonymized_handoff(_sample(spark), 'made-up-salt-4711', '{workdir}/h').collect()\n"
        "assert len(rows) == 3\n"
        "spark.stop()\n"
    )
    subprocess.run([sys.executable, "-c", script], check=True, cwd=Path(__file__).parents[1])
    logs = [p for p in Path(workdir).rglob("*") if p.is_file() and "/h/" not in str(p)]
    assert any(b"SparkListenerSQLExecutionStart" in p.read_bytes() for p in logs)
    assert not any(b"made-up-salt-4711" in p.read_bytes() for p in logs)
