"""The command line runs the full analytics and reports the rows of each output."""

from __future__ import annotations

import os

from landed import tables_dir
from tripwise.__main__ import main


def test_command_line_writes_four_outputs(spark, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "cli")
    main([tables_dir("sf0.001"), out, "--segment-table", "cli_test_segments"])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == {"segments", "next_trip", "repurchase_7d", "repurchase_30d"}
    assert os.path.isdir(os.path.join(out, "clientes_segmentados.csv"))
    assert os.path.isdir(os.path.join(out, "previsoes_finais.csv"))
