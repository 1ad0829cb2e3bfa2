"""Tests that the sequence store avoids shuffling wide rows and overwrites data safely."""

import re

import pytest

from panelcast.functions.literals import quote
from panelcast.operators.sequences import filter_trainable
from panelcast.plans import datasets
from panelcast.plans.inputs import Inputs
from panelcast.runtime.buckets import BucketedFolder
from panelcast.sources import sequence_store
from panelcast.sources.sequence_store import SequenceStore
from panelcast.spec import EVERYONE, NEW, SPLITS, SUBSCRIBER
from tests import tiny_panel
from tests.helpers import assert_same_rows
from tests.test_sources import list_data_files, write_two_cohorts
from tests.tiny_panel import TINY_SPEC


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_two_cohorts(spark, tmp_path_factory.mktemp("panel"))


@pytest.fixture
def shuffled(capsys):
    """Return a function that extracts the names of all shuffled columns from a DataFrame's plan."""

    def get_shuffled_columns(df):
        df.explain("formatted")
        inputs = re.findall(
            r"^\(\d+\) Exchange\nInput.*", capsys.readouterr().out, re.MULTILINE
        )
        return set(re.findall(r"(\w+)#", " ".join(inputs)))

    return get_shuffled_columns


@pytest.mark.parametrize("from_saved_dataset", [False, True])
def test_save_and_load_do_not_shuffle_sequences(
    spark, data_dir, folder, monkeypatch, shuffled, from_saved_dataset
):
    spark = folder.spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = SequenceStore(folder, TINY_SPEC)
    original_write = BucketedFolder.replace_partitions
    writes = []

    def record_write(table, rows, columns):
        writes.append((table, rows))
        original_write(table, rows, columns)

    monkeypatch.setattr(BucketedFolder, "replace_partitions", record_write)
    if from_saved_dataset:
        dataset = datasets.save_datasets(
            Inputs(spark, data_dir, TINY_SPEC), folder.child("dataset")
        )
        padded = datasets.load_saved_sequences(dataset, EVERYONE)
        store.save(
            filter_trainable(padded, TINY_SPEC, keep_subscribers=True),
            dataset.layout(EVERYONE),
        )
    else:
        datasets.build_sequences(spark, data_dir, folder.path, TINY_SPEC)
    table, written_df = writes[-1]
    assert not shuffled(written_df) & {"steps", "num_seq"}
    assert len(list_data_files(folder, "sequences")) <= len(SPLITS) * table.buckets

    # The reader may use a different number of shuffle partitions than the writer.
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    loaded = store.load()
    assert "snapshot_time" in shuffled(loaded) and "num_seq" not in shuffled(loaded)
    saved = store.read().select(*map(quote, loaded.columns)).collect()
    assert len(saved) == 20
    assert_same_rows(loaded.collect(), saved)


def test_load_rejects_interrupted_save_and_overwrite_removes_stale_rows(
    spark, data_dir, folder, monkeypatch
):
    source, store = (
        SequenceStore(folder.child(name), TINY_SPEC) for name in ("source", "copy")
    )
    datasets.build_sequences(spark, data_dir, source.folder.path, TINY_SPEC)
    store.save(source.read())
    val_df = source.read().filter("split = 'val'")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(sequence_store, "write_facts", None)
        store.save(val_df)
    with pytest.raises(ValueError, match="no finished sequences"):
        store.load()
    store.save(val_df)
    assert_same_rows(store.load().collect(), val_df.collect())
    assert store.load(["train"]).count() == store.load([]).count() == 0


@pytest.mark.parametrize("subscribers", [0, 3])
def test_counts_excluded_subscribers_when_output_is_empty(
    spark, tmp_path, folder, subscribers
):
    entities = [f"c{n}" for n in range(subscribers)]
    states = [NEW, *[SUBSCRIBER] * 3]
    data_dir = tiny_panel.write_tables(
        spark,
        tmp_path / "in",
        snapshots=[
            row for entity in entities for row in tiny_panel.history(entity, states)
        ],
        outcomes=[
            row for entity in entities for row in tiny_panel.outcomes(entity, [1, 2])
        ],
    )
    assert (
        datasets.build_sequences(spark, data_dir, folder.path, TINY_SPEC).count() == 0
    )
    store = SequenceStore(folder, TINY_SPEC)
    assert store.exclusions() == {"active_subscribers": subscribers}
    assert store.load().count() == 0
