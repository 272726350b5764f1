import json
import pickle
import struct

import pyarrow.fs as pafs
import pytest
from pyspark.sql.types import StructType
from pairflow.functions.payloads import decode
from pairflow.sources import seqfile as sq


def test_vlong_round_trip():
    for n in (0, 1, 127, 128, -112, -113, 300, 2 ** 31, -(2 ** 40)):
        out = bytearray()
        sq.write_vlong(out, n)
        assert sq.read_vlong(bytes(out), 0) == (n, len(out))


def test_reading_tasks_do_not_carry_the_list_of_all_files():
    sent = []
    for n in (1, 1000):
        files = json.dumps([[f"/data/{i}/part-00000", 100] for i in range(n)])
        reader = sq.SeqFileReader({"files": files}, StructType.fromDDL("path string"))
        assert sum(len(p.ranges) for p in reader.partitions()) == n
        sent.append(len(pickle.dumps(reader)))
    assert sent[0] == sent[1]
