"""Templates for common licenses and license notices, in the markup of :mod:`keyloom.llm.license_scan`."""

# (label, phrase) pairs. Every occurrence of these short phrases is counted.
BASE_PHRASES = (
    ("mit", "under the MIT License"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

_AS_PUBLISHED = "[as published by the Free Software Foundation] [either]"
_CREATIVE_COMMONS_VERSION = "{1.0|2.0|2.5|3.0|4.0|License|Licence|International}"

# (label, template) pairs for the standard notices and grant clauses published by the license stewards.
TEMPLATES = (
    ("mit", "under the terms of the MIT {License|Licence}"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of <the work 1-12>
        to deal in <the work 1-4> without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, {sublicense|sub-license}, and/or sell copies of <the work 1-4>
        and to permit persons to whom <the work 1-4> {is|are} furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice [including the next paragraph]
        shall be included in all copies or substantial portions""",
    ),
    (
        "apache-2",
        "{under the Apache|SPDX-License-Identifier: Apache} [Software] [License] {2.0|v2}",
    ),
    (
        "apache-2",
        """Licensed under the Apache {License|Licence}, Version 2.0 [(the "License");] you may not use
        <the work 1-4> except in compliance with the {License|Licence}""",
    ),
    (
        "bsd",
        """Redistribution and use [of <the work 1-6>] in source and binary forms, with or without modification,
        {are|is} permitted provided that the following conditions are met: <bullet 0-1> Redistributions of
        source code must retain the [above] copyright notice""",
    ),
    ("bsd", "{under the|SPDX-License-Identifier:} {BSD {2|3}-Clause|{2|3}-Clause BSD}"),
    (
        "isc",
        """Permission to use, copy, modify, and[/or] distribute <the work 1-4> for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies""",
    ),
    (
        "gpl-2",
        f"GNU {{General Public {{License|Licence}} [(GPL)]|GPL}} {_AS_PUBLISHED} {{version 2|v2}}",
    ),
    (
        "gpl-3",
        f"GNU {{General Public {{License|Licence}} [(GPL)]|GPL}} {_AS_PUBLISHED} {{version 3|v3}}",
    ),
    ("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    ("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    (
        "lgpl",
        "under [the terms of] the GNU {Lesser|Library} General Public {License|Licence}",
    ),
    (
        "agpl-3",
        f"GNU Affero General Public {{License|Licence}} {_AS_PUBLISHED} {{version 3|v3}}",
    ),
    ("mpl-2", "Mozilla Public {License|Licence}, [{v.|Version}] 2.0"),
    ("cc-by", f"{{CC BY|Creative Commons Attribution}} {_CREATIVE_COMMONS_VERSION}"),
    ("cc-by-sa", "{CC BY-SA|Creative Commons Attribution-{ShareAlike|Share Alike}}"),
    (
        "cc-by-nd",
        f"{{CC BY-ND|Creative Commons Attribution-{{NoDerivatives|NoDerivs}}}} {_CREATIVE_COMMONS_VERSION}",
    ),
    ("cc-by-nc", "Creative Commons Attribution-{NonCommercial|Non-Commercial}"),
    (
        "cc0",
        "{CC0 1.0|Creative Commons {Zero|CC0}} [Universal] [Public Domain Dedication]",
    ),
    (
        "unlicense",
        "This is free and unencumbered <the work 1-3> released into the public domain",
    ),
    ("all-rights-reserved", "[Copyright <year and holder 1-12>] All rights reserved"),
)
