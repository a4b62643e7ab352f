"""JSON documents become typed rows; those that cannot be read are kept as received."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from slotwise.schemas import REVIEWS, SERVICES
from slotwise.sources import load_documents

#: Made-up documents; the second list is damaged on purpose.
WHOLE = [
    r'{"review_id":1,"comment":"a\nb \"q\" <é> \\","created_at":"2024-03-01T10:11:12.123456Z","rating":5}',
    '  {"review_id":2,"comment":"","created_at":null,"is_featured":false,"other":{"deep":[1,2]}}',
    "{}",
]
BROKEN = [
    '{"review_id":3,"comment":"x"', '{"review_id":4} tail', '{"review_id":5}}', '[{"review_id":6}]', "7", "null",
    '{"review_id":"x8"}', '{"review_id":9,"rating":1.5}', '{"review_id":10,"created_at":"no time"}',
    '{"review_id":11},"z":{"a":1}', '{"review_id":12},{"review_id":13}',
]


def test_whole_and_broken_documents(spark, tmp_path):
    (tmp_path / "in.json").write_text("\n".join([*WHOLE, "", "  ", *BROKEN]), encoding="utf-8")
    table = load_documents(spark, str(tmp_path / "in.json"), REVIEWS, str(tmp_path / "out"))
    rows = {r.review_id: r for r in table.rows.collect()}
    assert set(rows) == {1, 2, None} and table.rows.schema == REVIEWS
    assert rows[1].comment == 'a\nb "q" <é> \\' and rows[2].comment == "" and rows[None].comment is None
    assert rows[1].created_at.replace(tzinfo=None) == dt.datetime.fromtimestamp(1709287872.123456)
    assert sorted(r.document for r in table.quarantine.collect()) == sorted(BROKEN)


def test_prices_keep_their_cents(spark, tmp_path):
    (tmp_path / "in.json").write_text('{"service_id":1,"price":9999999999.99}\n{"service_id":2,"price":0.10}')
    rows = load_documents(spark, str(tmp_path / "in.json"), SERVICES, str(tmp_path / "out")).rows.collect()
    assert {r.service_id: r.price for r in rows} == {1: Decimal("9999999999.99"), 2: Decimal("0.10")}


def test_empty_delivery(spark, tmp_path):
    (tmp_path / "in.json").write_text("")
    table = load_documents(spark, str(tmp_path / "in.json"), SERVICES, str(tmp_path / "out"))
    assert table.rows.count() == table.quarantine.count() == 0
