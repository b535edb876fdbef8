"""Text templates for detecting common licenses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_GPL_GRANT = (
    "terms of the GNU General Public License as published by the Free Software Foundation, either version {} of the "
    "License"
)

# (SPDX identifier, template name, text as published by the license steward or as commonly cited).
# For licenses that share most of their notice, the template contains only the part that differs.
TEMPLATES = (
    ("MIT", "mention", "under the MIT License"),
    (
        "MIT",
        "grant",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    ("Apache-2.0", "mention", "Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "disclaimer",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See '
        "the License for the specific language governing permissions and limitations under the License.",
    ),
    (
        "BSD-2-Clause",
        "grant",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution.",
    ),
    (
        "BSD-3-Clause",
        "endorsement",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    (
        "ISC",
        "grant",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("GPL-2.0", "mention", "GNU General Public License, version 2"),
    ("GPL-2.0", "grant", _GPL_GRANT.format(2)),
    ("GPL-3.0", "mention", "GNU General Public License, version 3"),
    ("GPL-3.0", "grant", _GPL_GRANT.format(3)),
    ("LGPL", "mention", "GNU Lesser General Public License"),
    ("AGPL-3.0", "mention", "GNU Affero General Public License"),
    ("MPL-2.0", "mention", "Mozilla Public License, v. 2.0"),
    (
        "Unlicense",
        "grant",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "mention", "CC0 1.0 Universal"),
    ("CC-BY-4.0", "mention", "CC BY 4.0"),
    ("CC-BY-4.0", "title", "Creative Commons Attribution 4.0"),
    ("CC-BY-SA-4.0", "mention", "CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "title", "Creative Commons Attribution-ShareAlike 4.0"),
    ("CC-BY-NC-4.0", "mention", "CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "title", "Creative Commons Attribution-NonCommercial 4.0"),
    ("CC-BY-NC-SA-4.0", "mention", "CC BY-NC-SA 4.0"),
    ("CC-BY-ND-4.0", "mention", "CC BY-ND 4.0"),
    ("CC-BY-NC-ND-4.0", "mention", "CC BY-NC-ND 4.0"),
    ("LicenseRef-All-Rights-Reserved", "mention", "All rights reserved"),
)


def load_common_templates(spark: SparkSession) -> DataFrame:
    """Return :data:`TEMPLATES` as a DataFrame with ``license``, ``template`` and ``text`` columns."""
    rows = F.array(*(F.struct(*map(F.lit, template)) for template in TEMPLATES))
    return (
        spark.range(0, 1, 1, 1)
        .select(F.inline(rows))
        .toDF("license", "template", "text")
    )
