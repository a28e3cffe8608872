"""Line numbers of text files are exact, also when files are split into blocks."""

import os
import random
import tempfile

from eventlens.sources.text_files import read_log_lines


def test_line_numbers_across_blocks(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    rnd = random.Random(3)
    expected = {}
    for f in range(3):
        path = os.path.join(folder, f"collector-{f}.log")
        lines = [f"{f},{i}," + "x" * rnd.randint(0, 300) for i in range(400 if f == 0 else 20)]
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        for i, line in enumerate(lines, start=1):
            expected[(os.path.basename(path), i)] = line
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        rows = read_log_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(os.path.basename(r.file_name), r.line_no): r.line for r in rows}
    assert got == expected
