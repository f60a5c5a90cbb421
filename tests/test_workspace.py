from __future__ import annotations

from kiln import workspace


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    master = "local[2]"

    def __init__(self):
        self.folder = None

    def getCheckpointDir(self):
        return None if self.folder is None else self.folder + "/abc"

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self):
        self.conf = _Conf()
        self.sparkContext = _Context()


def test_local_session_without_a_shared_folder_gets_one_and_keeps_it():
    session = _Session()
    first = workspace.shared_root(session)
    assert first.endswith("/abc") and workspace.shared_root(session) == first
    assert workspace.new_run_dir(session, "x") != workspace.new_run_dir(session, "x")


def test_cluster_session_without_a_shared_folder_is_refused():
    session = _Session()
    session.sparkContext.master = "yarn"
    try:
        workspace.shared_root(session)
    except RuntimeError:
        return
    raise AssertionError("expected a RuntimeError")
