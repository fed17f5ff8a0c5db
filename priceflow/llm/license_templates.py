"""Templates for well-known licence names and notices. Braces mark key phrases, which must match word for word."""

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    text: str


# Unversioned names of the most common licence families.
NAME_TEMPLATES = (
    Template("gpl", "{GNU General Public License}"),
    Template("apache", "{Apache License}"),
    Template("cc-by", "{CC BY}"),
    Template("mit", "{MIT License}"),
)

# Versions, variants and the opening sentences of the public licence texts.
NOTICE_TEMPLATES = (
    Template("gpl-2.0", "{GNU General Public License, version 2}"),
    Template("gpl-3.0", "{GNU General Public License, version 3}"),
    *(
        Template(
            f"gpl-{version}.0",
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"{{GNU General Public License}} as published by the Free Software Foundation, either "
            f"{{version {version}}} of the License, or (at your option) any later version.",
        )
        for version in (2, 3)
    ),
    Template("lgpl", "{GNU Lesser General Public License}"),
    Template("lgpl", "{GNU Library General Public License}"),
    Template("agpl", "{GNU Affero General Public License}"),
    Template("gfdl", "{GNU Free Documentation License}"),
    Template("apache-2.0", "{Apache License, Version 2.0}"),
    Template("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    Template("mit", "{SPDX-License-Identifier: MIT}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software {without restriction}',
    ),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} "
        "is hereby granted",
    ),
    Template(
        "zlib",
        "{Permission is granted to anyone} to use this software for any purpose, including commercial "
        "applications, and to alter it and {redistribute it freely}",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
    Template("mpl", "{Mozilla Public License}"),
    Template("epl", "{Eclipse Public License}"),
    Template("boost", "{Boost Software License}"),
    Template("cc-by", "{Creative Commons Attribution}"),
    Template("cc-by-nc", "{CC BY-NC}"),
    Template("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    Template("cc-by-nd", "{CC BY-ND}"),
    Template("cc-by-sa", "{CC BY-SA}"),
    Template("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    Template("cc0", "{CC0 1.0}"),
)
