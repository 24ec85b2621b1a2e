"""Session helpers: input measurement, shuffle sizing and the shared working folder."""

from __future__ import annotations

import os

from conftest import folder

from supplylens.session import input_bytes, output_folder, run_folder, shared_root, size_shuffle


def test_input_bytes_sums_every_file_below_the_folder(spark, scratch):
    sizes = {"a.bin": 10, "nested/b.bin": 2500, "nested/deeper/c.bin": 0}
    for name, size in sizes.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(b"x" * size)
    assert input_bytes(spark, scratch) == sum(sizes.values())


def test_size_shuffle_rounds_up_and_keeps_default_parallelism(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    floor = spark.sparkContext.defaultParallelism
    try:
        assert size_shuffle(spark, 0) == floor
        assert size_shuffle(spark, 1, target_bytes=100) == floor
        assert size_shuffle(spark, 100 * (floor + 3) + 1, target_bytes=100) == floor + 4
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(floor + 4)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_working_folders_live_under_the_checkpoint_setting(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert output_folder(spark, "reports", "/data/a") == output_folder(spark, "reports", "/data/a/")
    assert output_folder(spark, "reports", "/data/a") != output_folder(spark, "reports", "/data/b")
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second and first.startswith(root) and second.startswith(root)


def test_input_bytes_of_a_table_folder(spark):
    root = folder("sf0.001")
    expected = sum(
        os.path.getsize(os.path.join(base, name))
        for base, _, names in os.walk(root)
        for name in names
        if not name.startswith((".", "_"))
    )
    assert input_bytes(spark, root) == expected > 0
