from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from martwright.session import run_concurrently
from martwright.sources.scratch import intermediates, materialize, get_shared_folder


def get_input_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_intermediates_context_cleans_up_only_its_own_files(spark):
    outer_dir = get_input_folder(materialize(spark.range(3)))
    with intermediates():
        (thread_dir,) = run_concurrently(
            spark, lambda: get_input_folder(materialize(spark.range(3)))
        )
        assert thread_dir.parent == Path(urlparse(get_shared_folder(spark)).path)
        assert thread_dir.exists()
    assert outer_dir.exists() and not thread_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.configure_mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
