import os
import shutil

import pytest
import regex

from conftest import data_dir, rows_of
from jobsight.schema import POSTING_FIELDS
from jobsight.sources.tables import read_feed, read_postings
from jobsight.streaming.alerts import job_alerts


def _search(title, location):
    words = frozenset(w for w in regex.split(r"\p{White_Space}+", (title or "").lower()) if w)
    return words, regex.sub(r"^\p{White_Space}+|\p{White_Space}+$", "", (location or "").lower())


def _by_comparison(spark, folder):
    """Every posting compared with all searches of its place."""
    places = {}
    for r in read_postings(spark, folder).collect():
        if all(r[f] for f in POSTING_FIELDS):
            words, place = _search(r.Title, r.Location)
            if words and place:
                places.setdefault(place, set()).add(words)
    alerts = set()
    for title, location, ref in read_feed(spark, folder).select("Title", "Location", "posting_ref").distinct().collect():
        words, place = _search(title, location)
        alerts |= {(" ".join(sorted(s)), place, ref) for s in places.get(place, ()) if s <= words}
    return sorted(alerts, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_alerts_match_a_full_comparison(spark, scale):
    assert rows_of(job_alerts(spark, data_dir(scale))) == _by_comparison(spark, data_dir(scale))


def test_a_restart_neither_loses_nor_repeats_alerts(spark, tmp_path):
    source, out = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()
    for name in ("postings", "posting_feed"):
        shutil.copyfile(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), source / f"{name}.parquet")
    before = rows_of(job_alerts(spark, str(source), out_dir=out))
    again = read_feed(spark, str(source)).limit(200).selectExpr("* except (posting_ref)", "if(event_id % 2 = 0, posting_ref, posting_ref || 'x') as posting_ref")
    again.write.parquet(str(source / "posting_feed-2.parquet"))
    after = rows_of(job_alerts(spark, str(source), out_dir=out))
    assert set(before) < set(after) and after == _by_comparison_of_both(spark, source)


def _by_comparison_of_both(spark, source):
    first = _by_comparison(spark, str(source))
    os.rename(source / "posting_feed.parquet", source / "kept")
    os.rename(source / "posting_feed-2.parquet", source / "posting_feed.parquet")
    return sorted({*first, *_by_comparison(spark, str(source))}, key=repr)
