"""Hosts and the registered domains that they belong to."""

from __future__ import annotations

from kelvin.llm.hosts import judge_pages


def test_sites_under_one_public_suffix_are_apart(spark):
    pages = [(i, f"https://p{i}.bad.co.uk/", 0.0) for i in range(40)] + [(100 + i, f"https://p{i}.good.co.uk/", 1.0) for i in range(40)]
    pages += [(200, "https://new.bad.co.uk/", None), (201, "https://new.good.co.uk/", None), (202, "https://co.uk/", None)]
    got = {r.page_id: r for r in judge_pages(spark.createDataFrame(pages, "page_id int, url string, good double"), []).collect()}
    assert (got[200].verdict, got[201].verdict) == ("block", "allow") and len(got) == len(pages)
    assert got[200].good_share < 0.2 and got[201].good_share > 0.8
