"""How work is dealt to tasks."""

from pyspark.sql.functions import count

from gristline.llm.tasks import BUCKETS_PER_TASK, group_by_bucket
from tests.support import physical_plan


def test_partitions_grow_in_number_with_the_buckets(table):
    grouped = group_by_bucket(
        table("bucket int", [(0,), (1,)]), 5_000 * BUCKETS_PER_TASK
    )
    assert ", 5000)" in physical_plan(grouped.agg(count("*")))
