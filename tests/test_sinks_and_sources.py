"""Round trips and reruns of the sinks, and the landing-file reader.

All rows and files here are made up for the test.
"""

import datetime
import os
import tempfile
from cdnpulse.sources.landing import read_landing_files

A = "a" * 22
B = "b" * 22


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-"), name)


def bandwidth_rows(spark, rows):
    return spark.createDataFrame(
        rows, "cid string, ctime bigint, edge array<bigint>, edgecode array<bigint>, up array<bigint>, upcode array<bigint>"
    )


def table_rows(df):
    return sorted((r.month, r.cid, r.ctime, tuple(r.edge or ()), tuple(r.up or ())) for r in df.collect())


def landing_rows(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, file_path string, arrival bigint, landed_at timestamp_ntz, line string")


def test_read_landing_files_reads_only_log_files_of_the_range(spark):
    root = fresh("landing")
    minute = os.path.join(root, "2024_04_01", "00", "00")
    os.makedirs(minute)
    with open(os.path.join(minute, "n1.log"), "w") as f:
        f.write("first\n\nthird")  # no final newline
    for other in ("n1.log.tmp", "n1.txt", "n1.LOG"):
        with open(os.path.join(minute, other), "w") as f:
            f.write("ignored\n")
    later = os.path.join(root, "2024_04_01", "00", "07")
    os.makedirs(later)
    with open(os.path.join(later, "n2.log"), "w") as f:
        f.write("outside\n")
    df = read_landing_files(spark, root, 1711929600, 1711929600 + 300)
    rows = df.orderBy("seq").collect()
    assert [r.line for r in rows] == ["first", "", "third"]
    assert {r.file_path for r in rows} == {"2024_04_01/00/00/n1.log"}
    assert {r.arrival for r in rows} == {1711929600}
    assert read_landing_files(spark, root, 1711929600 + 3600, 1711929600 + 7200).count() == 0


def test_text_lines_are_numbered_in_input_order(spark):
    # Spark reads the larger file first, and cuts it into several splits here.
    root = fresh("landing")
    wanted = []
    for minute, name, n in (("00", "b", 3), ("00", "a", 2), ("01", "a", 4000)):
        folder = os.path.join(root, "2024_04_01", "00", minute)
        os.makedirs(folder, exist_ok=True)
        rows = [f"{minute} {name} {i}" for i in range(n)]
        with open(os.path.join(folder, f"{name}.log"), "w") as f:
            f.write("\n".join(rows) + "\n")
        wanted.append((minute, name, rows))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = read_landing_files(spark, root, 1711929600, 1711929900).orderBy("seq").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line for r in rows] == [x for *_, lines in sorted(wanted) for x in lines]
    assert [r.seq for r in rows] == list(range(4005))
