"""Tests for directory listing and URI conversion for other libraries."""

from unittest.mock import patch

from quarterhouse.sources.filesystem import Location


def test_listing_preserves_child_names(spark, tmp_path):
    names = ["_layer=10", "_layer=9", "_layer=x", "a b", "a,b", "100%25", "line\nbreak"]
    for name in names:
        (tmp_path / name).mkdir()
    folder = Location(spark, str(tmp_path))

    assert sorted(folder.child_names()) == sorted(names)
    assert folder.numbered_children("_layer=") == [9, 10]
    assert (folder / "a b").child_names() == (folder / "absent").child_names() == []


def test_large_listing_avoids_per_entry_jvm_calls(spark, tmp_path):
    for i in range(1000):
        (tmp_path / f"run_{i}").mkdir()
    folder = Location(spark, str(tmp_path))
    client = spark.sparkContext._gateway._gateway_client

    with patch.object(
        client, "send_command", wraps=client.send_command
    ) as spy_send_command:
        assert folder.numbered_children("run_") == list(range(1000))

    assert spy_send_command.call_count < 1000


def test_s3a_path_converts_to_pyarrow_compatible_uri(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    # The bucket is a placeholder and is never accessed.
    folder._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")("s3a://bucket/a b")
    assert folder.uri() == "s3://bucket/a%20b"
