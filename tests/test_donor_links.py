"""Record linkage on made-up people."""

from __future__ import annotations

from donorscope.plans.donor_links import duplicate_links

SCHEMA = "record_id string, email string, first_name string, family_name string, birth_date string, postcode string"


def _people() -> list[tuple]:
    """200 homes of two people each; every fifth person was entered again with faults in two fields."""
    rows = []
    for i in range(400):
        home = i // 2
        person = [f"p{i * 7919}@example.org", f"name{i % 23}", f"family{home * 31}", f"19{i % 90 + 10}-0{i % 9 + 1}-1{i % 7}", f"{home * 97:05}"]
        rows.append((f"r{i:03}", *person))
        if i % 5 == 0:
            person[i % 4], person[i % 4 + 1] = None, (person[i % 4 + 1] + "x" if i % 2 else "other")
            rows.append((f"r{i:03}-again", *person))
    return rows


def test_people_entered_twice_are_linked(spark):
    odd = [(None, "a", "b", "c", "d", "e"), ("empty", None, "", " ", None, None)]
    links = {(r.left_id, r.right_id): r.probability for r in duplicate_links(spark.createDataFrame(_people() + odd, SCHEMA)).collect()}
    wanted = {(f"r{i:03}", f"r{i:03}-again") for i in range(0, 400, 5)}
    assert len(wanted & links.keys()) >= 0.95 * len(wanted) and len(links.keys() - wanted) <= 2
    assert all(0.5 <= p <= 1 for p in links.values())


def test_many_copies_are_linked_to_the_first(spark, monkeypatch):
    monkeypatch.setattr("donorscope.plans.donor_links.BLOCK_RECORDS", 5)
    copies = [(f"z{i:02}", "z@example.org", "zoe", "zed", "1950-01-01", "00001") for i in range(30)]
    links = {(r.left_id, r.right_id) for r in duplicate_links(spark.createDataFrame(_people() + copies, SCHEMA)).collect()}
    assert {pair for pair in links if pair[0].startswith("z")} == {("z00", f"z{i:02}") for i in range(1, 30)}


def test_no_records_give_no_links(spark):
    assert duplicate_links(spark.createDataFrame([], SCHEMA)).collect() == []
