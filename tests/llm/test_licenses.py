"""Licence notices and their inheritance along paths. The files are made up."""

from brasserie.llm import licenses

FILES = {
    "p/LICENSE": "Released under the MIT License.",
    "p/a/b/x.py": "plain words",
    "p/a/COPYING": "Some words\nThis work is licensed under the GNU General Public License, version 3.\nmore",
    "p/a/y.py": "code\nLicensed under the Apache License, Version 2.0.\ncode",
    "p/z.py": None,
    "pa/z.py": "the license of a shop is a public matter of general interest",
    "top.py": "",
}
WANT = {
    "p/LICENSE": ("MIT", "p/LICENSE"),
    "p/a/b/x.py": ("GPL-3.0", "p/a/COPYING"),
    "p/a/COPYING": ("GPL-3.0", "p/a/COPYING"),
    "p/a/y.py": ("Apache-2.0", "p/a/y.py"),
    "p/z.py": ("MIT", "p/LICENSE"),
    "pa/z.py": (None, None),
    "top.py": (None, None),
    None: (None, None),
}


# Usual notices as they stand in files; the sentences around them are made up.
PASSAGES = {
    "BSD-3-Clause": "Copyright (c) 2020\n\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions\n# are met:\n",
    "MIT": "Soup is served at noon. Released under the MIT License. Guests may bring their own bread and wine to the table.",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n",
    "GPL-2.0": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Copyright (C) 1989, 1991 Free Software Foundation, Inc.,\n",
    None: "The license of the bar is under the table, and the public may use the general terms of the kitchen.",
}


def test_notices_across_lines_and_inside_paragraphs(spark):
    rows = [(i, f"{i}/x", text) for i, text in enumerate(PASSAGES.values())]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id int, path string, text string")).collect()
    assert [r.license for r in sorted(found)] == list(PASSAGES)


def test_own_and_inherited(spark):
    rows = [(i, p, t, "clash") for i, (p, t) in enumerate([*FILES.items(), (None, "no path")])]
    files = spark.createDataFrame(rows, "doc_id int, path string, text string, license string")
    assert {r.path: (r.license, r.found_in) for r in licenses.scan(files).collect()} == WANT
    assert licenses.scan(files.where("false")).isEmpty()
