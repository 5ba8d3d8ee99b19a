"""The basket command line, run in its own process on a hand-worked file."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

# a tiny shop's baskets, worked out by hand
SHOP = "bread milk\nbread butter milk\nbread butter\nbread butter milk jam\nmilk tea\nbread butter tea\n"


def _lines(folder: str) -> list[str]:
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out.extend(fh.read().split("\n")[:-1])
    return out


def test_mine_baskets_command_line():
    work = tempfile.mkdtemp(prefix="ledgerline-cli-")
    src = os.path.join(work, "baskets.txt")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write(SHOP)
    out = os.path.join(work, "out")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    subprocess.run([sys.executable, "-m", "ledgerline.plans.mine_baskets", "--input", src, "--support", "0.5",
                    "--confidence", "0.8", "--output", out], check=True, env=env, cwd=repo,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL, timeout=600)
    assert sorted(_lines(os.path.join(out, "itemsets"))) == sorted(
        ["[bread]\t5", "[butter]\t4", "[milk]\t4", "[bread, butter]\t4", "[bread, milk]\t3"])
    assert sorted(_lines(os.path.join(out, "rules"))) == sorted(
        ["[butter]\t[bread]\t1.00", "[bread]\t[butter]\t0.80"])
