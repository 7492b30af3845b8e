from pathlib import Path
from types import SimpleNamespace

import pytest

from farelake.session import ensure_local_checkpoint_dir
from farelake.sources.scratch import materialize, create_scratch_folder
from farelake.sources.storage import Location


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", "local[8]"])
def test_local_checkpoint_dir_is_set_only_in_local_mode(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master, getCheckpointDir=list, setCheckpointDir=checkpoint_dirs.append
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "test")
    ensure_local_checkpoint_dir(session)
    assert len(checkpoint_dirs) == (master == "local[8]")


def test_move_does_not_overwrite_existing_destination(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    (folder / "a").write_text("é")
    (folder / "b").write_text("kept")
    with pytest.raises(FileExistsError):
        (folder / "a").move_to(folder / "b")
    assert ((folder / "a").read_text(), Path(tmp_path, "b").read_text()) == (
        "é",
        "kept",
    )
