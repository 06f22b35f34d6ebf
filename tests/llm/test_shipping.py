"""Objects sent to tasks can be deserialized on executors without the library installed."""

import pickle
import subprocess
import sys

from tillroll.llm import shipping
from tillroll.llm.shingles import Shingling


def test_broadcast_value_is_pickled_with_its_class_definition(tmp_path):
    script = (
        "import pickle, sys; sys.modules['tillroll'] = None;"
        "print(pickle.load(sys.stdin.buffer).band_length)"
    )
    payload = pickle.dumps(shipping._PickledByValue(Shingling(words=5, percent=80)))
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert int(output) == 6
