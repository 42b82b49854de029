"""License notices that are wrapped or resemble each other; the texts are made up for the tests."""

import math
import re

from meshwork.llm import licenses

MIT = """Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction."""
BSD = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:"""
TEXTS = [
    MIT,
    BSD,
    "Licensed under CC BY 4.0",
    "Text.\nLicensed under CC BY-NC 4.0\n",
    "Licensed under CC BY 4.0\nLicensed under CC BY-NC 4.0",
    "Released under the MIT License. Licensed under the Apache License, Version 2.0.",
    "Permission was granted to a person. " * 5 + "\nThe software has a copy of these files, free of charge.",
    "We obtain a copy of the software.\n\n\n\nPermission is free of charge to any person with associated files.",
    "",
    None,
]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute(text):
    """Labels of all blocks by comparing every one with every template."""
    lines = [set(WORD.findall(line.lower())) for line in (text or "").split("\n")]
    templates = {label: set(WORD.findall(notice.lower())) for label, notice in licenses.TEMPLATES.items()}
    found = set()
    for i, line in enumerate((text or "").split("\n")):
        blocks = [lines[i]] if lines[i] else []
        if lines[i] and len(line) <= 120:
            blocks.append(set().union(*lines[i : i + 3]))
        for block in blocks:
            matches = [
                (len(words & block) / len(words), len(words), label)
                for label, words in templates.items()
                if len(words & block) >= math.ceil(0.8 * len(words) - 1e-9)
            ]
            found |= {
                m[2] for m in matches
                if not any(
                    o > m and len(templates[o[2]] & templates[m[2]]) >= 0.8 * min(o[1], m[1]) for o in matches
                )
            }
    return found


def test_notices_equal_a_search_of_all_blocks(spark):
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {}
    for row in licenses.find_notices(documents, licenses.TEMPLATES, 0.8).collect():
        found.setdefault(row["doc_id"], set()).add(row["label"])
    assert found == {i: brute(text) for i, text in enumerate(TEXTS) if brute(text)}
    assert [found.get(i, set()) for i in range(5)] == [
        {"notice:mit-grant"}, {"notice:bsd"}, {"notice:cc-by-4.0"}, {"notice:cc-by-nc-4.0"},
        {"notice:cc-by-4.0", "notice:cc-by-nc-4.0"},
    ]
    assert found[5] == {"notice:mit", "notice:apache-2.0"} and 6 not in found and 7 not in found


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.scan_licenses(documents).collect() == []
