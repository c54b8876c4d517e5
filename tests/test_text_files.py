"""Measures summed from text files."""

from tidewater.plans import ingest_jobs


def test_measures_of_text_files(spark, tmp_path):
    # Made-up lines: valid ones, a carriage return that stays, closing commas, and lines that are no measures.
    (tmp_path / "a.txt").write_bytes(b"001,1.5,2025-06-02 00:00:01\n001, 2 ,2025-06-03 00:00:01\n\n001,x,2025-06-02\n")
    (tmp_path / "b.txt").write_bytes(b"001,1e1,2025-06-02 09:00:00,more,,\n002,-1,short\r\n002,3,,\n1,2\n")
    found = {(r["key"], r.times): r.wd for r in ingest_jobs.measure_lines_sum(spark, str(tmp_path)).collect()}
    assert found == {("001", "2025-06-0"): 13.5, ("002", "short\r"): -1.0}
    days = ingest_jobs.measure_lines_sum(spark, str(tmp_path), length=10, files_per_batch=1).collect()
    assert {(r["key"], r.times): r.wd for r in days} == {
        ("001", "2025-06-02"): 11.5, ("001", "2025-06-03"): 2.0, ("002", "short\r"): -1.0}
