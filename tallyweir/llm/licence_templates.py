"""Notice templates used for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A notice's standard text and the key phrases that must match verbatim (the full text if none are given)."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Phrases that identify a licence family regardless of context.
BASE_TEMPLATES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Standard short notices and opening sentences of common licences, labelled with their SPDX identifiers.
NOTICE_TEMPLATES = (
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template("mit", "Released under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
        ("free of charge", "obtaining a copy"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    Template(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("Lesser General Public License",),
    ),
    Template(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("Affero General Public License",),
    ),
    *(
        Template(
            f"gpl-{version}.0",
            notice.format(version),
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
        for notice in (
            "licensed under the GNU General Public License, version {}",
            "under the terms of the GNU General Public License as published by the Free Software Foundation, "
            "either version {} of the License",
        )
    ),
    *(
        Template(
            f"cc-{variant}-4.0",
            f"Licensed under CC {variant} 4.0",
            (f"CC {variant} 4.0",),
        )
        for variant in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
    ),
)

TEMPLATES = BASE_TEMPLATES + NOTICE_TEMPLATES
