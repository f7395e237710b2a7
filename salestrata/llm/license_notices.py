"""Default notices for the license scanner."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A text snippet that identifies a license."""

    license: str
    text: str


# Names and distinctive phrases of common public licenses, by SPDX identifier. Each is kept short
# enough that it doesn't match the equivalent sentence of another version or variant.
COMMON_NOTICES = (
    Notice("AGPL-3.0", "GNU Affero General Public License"),
    Notice("Apache-2.0", "Apache License, Version 2.0"),
    Notice("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Notice(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Notice("CC-BY-4.0", "CC BY 4.0"),
    Notice("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    Notice("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    Notice("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    Notice("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    Notice("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    Notice("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    Notice("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    Notice("CC0-1.0", "CC0 1.0 Universal"),
    Notice("GPL-2.0", "GNU General Public License, version 2"),
    Notice("GPL-2.0", "Foundation; either version 2 of the License"),
    Notice("GPL-3.0", "GNU General Public License, version 3"),
    Notice("GPL-3.0", "Foundation, either version 3 of the License"),
    Notice("LGPL", "GNU Lesser General Public License"),
    Notice("MIT", "under the MIT License"),
    Notice("MIT", "SPDX-License-Identifier: MIT"),
    Notice(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Notice("MPL-2.0", "Mozilla Public License, v. 2.0"),
    Notice("Proprietary", "All rights reserved"),
    Notice(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
