"""Built-in license templates: names used in notices for common licenses, and excerpts of their standard text."""

# SPDX identifiers mapped to the names used in license notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3",
    ],
    "LGPL-2.1": [
        "Lesser General Public License, version 2",
        "Lesser General Public License v2",
    ],
    "LGPL-3.0": [
        "Lesser General Public License, version 3",
        "Lesser General Public License v3",
    ],
    "AGPL-3.0": ["Affero General Public License"],
    "MPL-2.0": [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "Mozilla Public License 2.0",
    ],
    "Unlicense": ["under the Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal", "under CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike 4.0"],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Attribution-NonCommercial-NoDerivatives 4.0",
    ],
}

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_GNU_GRANT = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as
    published by the Free Software Foundation, either version {} of the License, or (at your option)
    any later version."""

# The grant clause of each license.
_LICENSE_GRANTS = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS}
        3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.""",
    "GPL-2.0": _GNU_GRANT.format("General", "2"),
    "GPL-3.0": _GNU_GRANT.format("General", "3"),
    "LGPL-2.1": _GNU_GRANT.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_GRANT.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_GRANT.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

TEMPLATES = (
    *(
        (license_id, name)
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        (license_id, f"License-Identifier: {license_id}")
        for license_id in _LICENSE_NAMES
        if not license_id.startswith("CC-")
    ),
    *_LICENSE_GRANTS.items(),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
