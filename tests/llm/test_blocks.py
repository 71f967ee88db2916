"""Letters between blocks and buckets: all arrive, and their number grows slower than the square of the blocks."""

import pytest

from parkcast.llm import blocks as B
from parkcast.llm.repeated_strings import remove_repeated_strings
from parkcast.llm.repeated_windows import remove_repeated_windows
from tests.llm.cases import documents, made_up_texts


def posted(spark, monkeypatch, n: int) -> tuple[int, list]:
    """Rows shuffled for ``n`` blocks that write to ``n`` buckets, and the buckets' replies."""
    rows = []

    def everyone(batches):
        for batch in batches:
            for block in batch["id"].to_pylist():
                yield from B.post([(bucket, b"%d" % (block * bucket)) for bucket in range(n)], block, n)

    sent = B.stored(spark.range(0, n, 1, 4).mapInArrow(everyone, B.POSTED), "posted")
    rows.append(sent.count())
    apply = type(sent.groupBy("route")).applyInArrow

    def counted(grouped, work, schema):
        found = B.stored(apply(grouped, work, schema), "sorted")
        rows.append(found.count())
        return found

    with monkeypatch.context() as patch:
        patch.setattr(type(sent.groupBy("route")), "applyInArrow", counted)
        replies = B.answer(sent, n, lambda payloads: [x + b"!" for x in payloads])
    return sum(rows), replies.collect()


def test_letters_grow_slower_than_the_square(spark, monkeypatch):
    monkeypatch.setattr(B, "FAN_OUT", 8)
    few, _ = posted(spark, monkeypatch, 30)
    many, replies = posted(spark, monkeypatch, 120)
    assert many < 10 * few
    got = {(r.block, x.bucket): bytes(x.content) for r in replies for x in r.letters}
    assert got == {(block, bucket): b"%d!" % (block * bucket) for block in range(120) for bucket in range(120)}


@pytest.mark.parametrize("operator", [remove_repeated_strings, remove_repeated_windows])
def test_routes_do_not_change_results(spark, monkeypatch, operator):
    monkeypatch.setattr(B, "BLOCK_BYTES", 5000)
    docs = documents(spark, made_up_texts(40))
    directly = operator(docs).collect()
    monkeypatch.setattr(B, "FAN_OUT", 2)
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    assert order(operator(docs).collect()) == order(directly)
