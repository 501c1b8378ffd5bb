import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from closecast.llm.arrays import mix, hash_to_bucket
from closecast.llm.tasks import Exchange


@pytest.mark.parametrize(("shards", "fan_out"), [(5, 8), (70, 8), (300, 7)])
def test_exchange_routes_entries_to_shards_without_fragmenting_batches(
    spark, shards, fan_out
):
    def send(batches):
        for row_id in (value for batch in batches for value in batch["id"].to_pylist()):
            numbers = np.arange(1000 * row_id, 1000 * row_id + 1000)
            yield {"number": numbers, "route": mix(numbers)}

    def receive(number):
        shard_ids = np.unique(hash_to_bucket(mix(number), shards))
        return {"home": shard_ids, "total": np.full(len(shard_ids), number.sum())}

    exchange = Exchange(shards, fan_out)
    num_entries = 1000 * shards
    packed_df = exchange.scatter(
        spark.range(shards).withColumn("text", F.lit("")), send, number="long"
    )
    assert packed_df.agg(F.avg(F.size("number"))).first()[0] >= 1000 / fan_out
    received = exchange.gather(packed_df, receive, "home long, total long").collect()
    assert sorted(shard_id for shard_id, _ in received) == list(range(shards))
    assert sum(total for _, total in received) == num_entries * (num_entries - 1) // 2


def test_bytes_per_entry_stay_bounded_up_to_100k_shards():
    def measure_bytes_per_entry(exchange):
        entries = exchange._addressed({"number": numbers, "route": mix(numbers)})
        packed_table = pa.table(
            exchange._pack(entries, {"number": "long"}, exchange._first_width())
        )
        assert len(packed_table) <= exchange.fan_out
        return packed_table.nbytes / len(numbers)

    numbers = np.arange(300_000)
    sizes = [
        measure_bytes_per_entry(Exchange(shards)) for shards in (512, 1000, 100_000)
    ]
    # Multi-hop exchanges add a 4-byte destination address to each entry.
    assert sizes == pytest.approx([8, 12, 12], abs=0.05)
