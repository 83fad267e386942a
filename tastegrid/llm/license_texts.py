"""Reference text for detecting license families: names, SPDX identifiers and standard notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A license family's names in prose, header identifiers and standard notices."""

    names: tuple[str, ...]
    identifiers: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _gnu_notice(name: str) -> str:
    return (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
        "the Free Software Foundation"
    )


def _creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    templates = (
        "CC {short}",
        "a CC {short} license",
        "a Creative Commons {long}",
        "the Creative Commons {long}",
    )
    names = [
        template.format(short=short, long=long)
        for short, long in variants
        for template in templates
    ]
    return LicenseFamily(tuple(names), tuple(f"CC-{short}" for short, _ in variants))


FAMILIES = {
    "mit": LicenseFamily(
        ("the MIT License", "an MIT license", "MIT License"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software",
        ),
    ),
    "isc": LicenseFamily(
        ("the ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",
        ),
    ),
    "bsd": LicenseFamily(
        (
            "the BSD License",
            "the BSD 2-Clause License",
            "the BSD 3-Clause License",
            "a BSD-style license",
        ),
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
        ),
    ),
    "apache": LicenseFamily(
        (
            "the Apache License",
            "the Apache 2.0 license",
            "Apache License",
            "Apache 2.0",
        ),
        ("Apache",),
        (
            "you may not use this file except in compliance with the License",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        ),
    ),
    "mpl": LicenseFamily(
        ("the Mozilla Public License", "the MPL"),
        ("MPL",),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License",
        ),
    ),
    "gpl": LicenseFamily(
        ("the GNU General Public License", "the GNU GPL", "the GPL"),
        ("GPL",),
        (_gnu_notice("GNU General Public License"),),
    ),
    "lgpl": LicenseFamily(
        ("the GNU Lesser General Public License", "the GNU LGPL", "the LGPL"),
        ("LGPL",),
        (_gnu_notice("GNU Lesser General Public License"),),
    ),
    "agpl": LicenseFamily(
        ("the GNU Affero General Public License", "the GNU AGPL", "the AGPL"),
        ("AGPL",),
        (_gnu_notice("GNU Affero General Public License"),),
    ),
    "cc-by": _creative_commons_family(("BY", "Attribution")),
    "cc-by-sa": _creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "cc-by-nd": _creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "cc-by-nc": _creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "the Unlicense"),
        ("CC0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "has waived all copyright and related or neighboring rights to this work",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (),
        (
            "All rights reserved",
            "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
        ),
    ),
}

# Templates that grant a license by name or identifier, and their optional prefixes and suffixes.
GRANTS = ("under {}", "under the terms of {}", "governed by {}")
HEADERS = ("SPDX-License-Identifier: {}", "License: {}")
SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "The code is",
    "Content is",
    "All text is",
)
VERBS = (
    "licensed",
    "released",
    "distributed",
    "published",
    "made available",
    "provided",
)
VERSIONS = (
    "",
    "",
    "version 2",
    "version 3",
    "Version 2.0",
    "3.0",
    "4.0",
    "4.0 International License",
    "or later",
)
COPYRIGHTS = (
    "Copyright (c) 2020 The Authors.",
    "Copyright 2015 The Contributors. All rights reserved.",
)

# Synthetic negative examples that resemble license text but grant no license. Placeholders take a license name.
MENTIONS = (
    "The talk compared {} with other licenses.",
    "Lawyers still argue about what {} means.",
    "What is {}?",
)
HARD_NEGATIVES = (
    "A driving license is issued under the terms of the road traffic act.",
    "The restaurant is licensed to sell wine.",
    "The prisoner was released under the terms of the amnesty.",
    "The album was released under the name of the band.",
    "The general public is invited, and all seats are reserved.",
    "All human rights are equal.",
    "The lecture at MIT is free of charge.",
    "The Apache server is distributed over many machines.",
    "Version 2.0 of this software is available.",
    "This work is published by the authors, with creative ideas about the commons.",
    "The project is governed by a foundation.",
    "Permission to use the hall is granted provided that it is left clean.",
)
