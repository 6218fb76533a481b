"""Where derived state lives when the session has no configured checkpoint folder."""

from draftwise import session


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, conf):
        self.master = master
        self._conf = _Conf(conf)
        self.dir = None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        # like Spark, the checkpoint folder gets a random subfolder once set
        return None if self.dir is None else self.dir + "/5f0c"

    def setCheckpointDir(self, d):
        self.dir = d


class _Session:
    def __init__(self, master="local[2]", conf=()):
        self.sparkContext = _Context(master, conf)
        self.conf = _Conf({})


def test_configured_folder_wins():
    s = _Session(conf={"spark.checkpoint.dir": "/shared/ck/"})
    assert session.shared_root(s) == "/shared/ck"


def test_local_folder_is_pinned():
    s = _Session()
    first = session.shared_root(s)
    assert session.shared_root(s) == first
    assert session.derived_path(s, "kind", "a") == session.derived_path(s, "kind", "a")


def test_cluster_without_folder_refuses():
    s = _Session(master="yarn")
    try:
        session.shared_root(s)
    except RuntimeError as ex:
        assert "spark.checkpoint.dir" in str(ex)
    else:
        raise AssertionError("expected a refusal")
