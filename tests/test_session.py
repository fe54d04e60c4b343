from types import SimpleNamespace

import pytest

from cardflow.session import scratch_root


def test_a_cluster_must_name_its_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_root(session)
