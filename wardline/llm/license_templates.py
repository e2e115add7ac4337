"""License detection templates, defined as (label, template) pairs.

Square brackets mark key phrases, which must all appear word for word in a matching text. Other
words only contribute to the similarity score. Matching ignores case and punctuation.
"""

# Generic mentions that name a license family or reserve all rights.
MENTIONS = (
    ("cc-by", "[CC BY]"),
    ("gpl", "[General Public License]"),
    ("reserved", "[All rights reserved]"),
)

# Notices and opening sentences of common licenses, with SPDX-style labels.
_NOTICES = (
    ("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    ("mit", "under the [MIT License]"),
    (
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "[without restriction]",
    ),
    (
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    (
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    ("mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    ("epl-2.0", "under the terms of the [Eclipse Public License] [2.0]"),
    ("bsl-1.0", "Distributed under the [Boost Software License], Version [1.0]"),
    ("lgpl", "GNU [Lesser General Public License]"),
    ("agpl", "GNU [Affero General Public License]"),
    ("gfdl", "GNU [Free Documentation License]"),
    (
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    ("cc0-1.0", "[CC0 1.0] Universal"),
)

_GPL_WORDINGS = (
    "the [GNU General Public License, version {}]",
    "under the terms of the [GNU General Public License] as published by the Free Software "
    "Foundation, either [version {}] of the License",
)

# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

_SPDX_TAGS = (
    "apache-2.0",
    "mit",
    "bsd",
    "isc",
    "mpl-2.0",
    "gpl-2.0",
    "gpl-3.0",
    "lgpl",
    "agpl",
)

TEMPLATES = (
    *MENTIONS,
    *_NOTICES,
    *(
        (f"gpl-{version}.0", text.format(version))
        for version in (2, 3)
        for text in _GPL_WORDINGS
    ),
    *(
        (f"cc-{short_name}-{version}", f"[{name} {version}]")
        for short_name, full_name in _CREATIVE_COMMONS.items()
        for name in (f"CC {short_name}", f"Creative Commons {full_name}")
        for version in ("2.0", "3.0", "4.0")
    ),
    *((label, f"[SPDX-License-Identifier: {label}]") for label in _SPDX_TAGS),
)
