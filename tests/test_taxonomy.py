import re

import pytest

from cadenza.plans import taxonomy
from conftest import compare, duck


@pytest.mark.parametrize("job,sql", [
    (taxonomy.parse_genre_report, taxonomy.PARSE_GENRE_REPORT_SQL),
    (taxonomy.genre_report, taxonomy.GENRE_REPORT_SQL),
])
def test_taxonomy_matches_sql(spark, small, job, sql):
    compare(job(spark, small), small, sql)


def test_ranked_subgenres_brute_force(spark, small):
    entries = duck(small, taxonomy.PARSE_GENRE_REPORT_SQL)
    want = {}
    by_fam = {}
    for file, line_no, fam, sub, count in entries:
        d = by_fam.setdefault(fam, {})
        tot, first = d.get(sub, (0, (file, line_no)))
        d[sub] = (tot + count, min(first, (file, line_no)))
    for fam, d in by_fam.items():
        names = sorted(d, key=lambda s: (-d[s][0], d[s][1]))
        if fam not in names:
            names = [fam] + names
        for i, s in enumerate(names, 1):
            want[(fam, i)] = s.title()
    got = {(r.family, r.position): r.subgenre for r in taxonomy.ranked_subgenres_job(spark, small).collect()}
    assert got == want


def test_report_text_lines(spark, tmp_path):
    # Made-up report lines for the test.
    lines = spark.createDataFrame([
        ("r.txt", 1, "title"), ("r.txt", 2, "- orphan: 3"), ("r.txt", 3, "## Rock (Total: 9)"),
        ("r.txt", 4, "- Indie Rock: 2"), ("r.txt", 5, "-  punk: 5"), ("r.txt", 6, "- punk: 1"),
        ("r.txt", 7, "## JAZZ (Total: 1)"), ("r.txt", 8, "- bebop: 1")], "file string, line_no int, line string")
    entries = taxonomy.parse_report_lines(lines)
    assert [(r.family, r.subgenre, r["count"]) for r in entries.orderBy("line_no").collect()] == [
        ("rock", "indie rock", 2), ("rock", "punk", 5), ("rock", "punk", 1), ("jazz", "bebop", 1)]
    text = [r.line for r in taxonomy.report_text(taxonomy.report_table(entries)).collect()]
    assert text == ["## ROCK (Total: 8)", "- punk: 6", "- indie rock: 2", "## JAZZ (Total: 1)", "- bebop: 1"]
    assert re.match(taxonomy.HEADER_PATTERN, "## HIP HOP (Total: 1087)")
