"""Notices found among made-up prose, in other words than the templates', and nothing else."""

from __future__ import annotations

import random

from shoplake.llm import licence_notices as ln


def test_notices_are_found_and_nothing_else(make_docs, prose):
    notices = {
        1: ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        2: ("(c) 2020 An Author. Released under the MIT License.", ["MIT"]),
        3: ("THIS WORK IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 3.", ["GPL-3.0"]),
        4: ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC"]),
        5: ("Licensed under CC BY-SA 4.0.\nReleased under the MIT License.", ["CC-BY-SA", "MIT"]),
        6: ("Our shop sells licensed goods under the sign of the general.", []),
        7: ("The driver's license was not valid under the law of the public road.", []),
        8: ("Licensed under the terms that you find at the door of the shop.", []),
    }
    rows = [(k, prose(60, k) + "\n" + text + "\n" + prose(30, 50 + k)) for k, (text, _) in notices.items()]
    rows += [(100 + k, prose(120, 100 + k)) for k in range(60)] + [(200, None), (201, ""), (202, "\n\n"), (203, notices[1][0]), (203, notices[1][0])]
    docs = make_docs(rows)
    found = {(r.doc_id, r.family) for r in ln.licence_notices(docs).collect()}
    assert found == {(k, f) for k, (_, families) in notices.items() for f in families} | {(203, "Apache-2.0")}
    assert ln.licence_notices(docs.limit(0)).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer."""
GPL = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,"""


def test_wrapped_notices_are_found(make_docs, prose):
    texts = {
        1: (MIT, ["MIT"]), 2: (BSD, ["BSD"]), 3: (GPL, ["GPL-3.0"]), 4: (MIT + "\n" + BSD + "\n" + GPL, ["BSD", "GPL-3.0", "MIT"]),
        5: ("\n".join(MIT.split()), ["MIT"]),
        6: ("Released under the MIT License.\nOther files: this work is licensed under the GNU\nGeneral Public License, version 3.", ["GPL-3.0", "MIT"]),
        7: ("This work is licensed under the GNU General Public License, version 3.\nLicensed under the Apache License, Version 2.0.", ["Apache-2.0", "GPL-3.0"]),
        8: ("Licensed under CC BY-SA 4.0.\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC", "CC-BY-SA"]),
        9: ("Released under\n\nthe MIT License", []),
        10: ("Licensed under the MIT License. Licensed under the Apache License, Version 2.0.", ["Apache-2.0", "MIT"]),
        11: ("Permission is hereby granted, free\n" + "of charge, to any person " + "(see above) " * 12 + "\nobtaining a copy of this software and associated documentation files", ["MIT"]),
    }
    rows = [(k, prose(60, k) + "\n" + text + "\n" + prose(30, 50 + k)) for k, (text, _) in texts.items()] + [(100 + k, prose(120, 100 + k)) for k in range(60)]
    found = sorted((r.doc_id, r.family) for r in ln.licence_notices(make_docs(rows)).collect())
    assert found == [(k, f) for k, (_, families) in texts.items() for f in families]


def test_passages_equal_a_search_of_all_windows(spark, make_docs, prose):
    """On one template, against every window of a text that begins and ends with one of its pairs."""
    template = "the a b c d".split()
    pairs = [" ".join(p) for p in zip(template, template[1:])]
    rng = random.Random(4)
    rows = [(k, " ".join(rng.choice("the a b c d x y".split()) for _ in range(30))) for k in range(200)]
    found = {(r.doc_id, r.first, r.last, round(r.share, 6)) for r in ln.passages(make_docs(rows), [(1, pairs)], 0.7).collect()}
    expected = set()
    for k, text in rows:
        words = text.split()
        at = [(i, f"{a} {b}") for i, (a, b) in enumerate(zip(words, words[1:])) if f"{a} {b}" in pairs]
        for first, _ in at:
            near = [(i, p) for i, p in at if first <= i < first + 4 * len(pairs)]
            if len({p for _, p in near}) >= 0.7 * len(pairs):
                last = max(min(i for i, q in near if q == p) for p in {p for _, p in near})
                expected.add((k, first, last + 1, round(len({p for _, p in near}) / len(pairs), 6)))
    assert found == expected and expected


def test_registered_columns(spark, make_docs, tmp_path):
    make_docs([(1, "Released under the MIT License\n\n\nReleased under CC0 1.0\n---\nReleased under the MIT License"), (2, None), (None, "x")]).write.parquet(str(tmp_path / "documents.parquet"))
    assert {tuple(map(str, r)) for r in ln.licences_query(spark, str(tmp_path)).collect()} == {("1", "['CC0', 'MIT']", "3"), ("2", "[]", "0"), ("None", "[]", "0")}
