"""Fixity audits: records that moved, were repeated, or hold nothing."""

from keyedstreams.llm import warc_fixity

PAGES = "page_id long, url string, html string"


def audit(spark, folder, ours, theirs):
    """Statuses by record number between two archives of one file each."""
    for name, rows in (("a", ours), ("b", theirs)):
        warc_fixity.write_archive(spark.createDataFrame(rows, PAGES).coalesce(1), f"{folder}/{name}")
    found = warc_fixity.audit(spark, f"{folder}/a", f"{folder}/b", r"part-(\d+)[^/]*$").collect()
    return sorted((r["record_id"].removeprefix("urn:page:"), r["status"]) for r in found)


def test_swapped_repeated_and_empty_records(spark, tmp_path):
    rows = [(i, f"http://x/{i}", "text " * (i % 7)) for i in range(60)] + [(60, None, None), (61, "", "")]
    swapped = rows.copy()
    swapped[20], swapped[40] = rows[40], rows[20]
    moved = audit(spark, tmp_path / "1", rows, swapped)
    assert {"20", "40"} <= {i for i, _ in moved} and {s for _, s in moved} == {"moved"}
    # Of three equal records one is lost; what follows only lies elsewhere.
    thrice = rows[:10] + [rows[3], rows[3]] + rows[10:]
    assert audit(spark, tmp_path / "2", thrice, rows[:10] + [rows[3]] + rows[10:]) == [("3", "missing")]
    assert audit(spark, tmp_path / "3", rows, rows) == []
    assert audit(spark, tmp_path / "4", [], []) == []
    assert audit(spark, tmp_path / "5", rows[:2], []) == [("0", "missing"), ("1", "missing")]
