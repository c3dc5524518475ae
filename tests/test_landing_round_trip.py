"""The landing text-file reader returns exactly the lines of files written from
the landing table: the latest delivery of every path is written as a file under
its minute folder, and reading the whole range back gives the same lines."""

import os
import tempfile
from collections import Counter

from sparkfixtures import data_root

from cdnpulse.jobs.tables import DATA_BEGIN, DATA_END
from cdnpulse.sources.landing import read_landing_files


def test_files_read_back_line_for_line(spark, duck):
    sf001 = os.path.join(data_root(), "sf0.001")
    rows = duck.execute(
        f"""
        WITH t AS (SELECT * FROM read_parquet('{sf001}/log_lines.parquet')),
        last AS (SELECT file_path, MAX(landed_at) AS landed_at FROM t GROUP BY file_path)
        SELECT t.file_path, t.arrival, t.line FROM t JOIN last USING (file_path, landed_at) ORDER BY t.seq
        """
    ).fetchall()
    root = tempfile.mkdtemp(prefix="run-")
    files: dict[str, list[str]] = {}
    for path, _, line in rows:
        files.setdefault(path, []).append(line)
    for path, lines in files.items():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    want = Counter((p, a, line) for p, a, line in rows if p.endswith(".log"))
    got = Counter(
        (r.file_path, r.arrival, r.line)
        for r in read_landing_files(spark, root, DATA_BEGIN, DATA_END).collect()
    )
    assert got == want
