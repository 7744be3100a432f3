"""Standard notices and opening excerpts of common licenses, keyed by SPDX identifier.

These are the defaults. For full coverage, pass the complete SPDX license list as templates instead.
"""

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _gnu_notice_templates(
    spdx_id: str, name: str, version: str
) -> list[tuple[str, str]]:
    return [
        (spdx_id, f"This work is licensed under the GNU {name}, version {version}."),
        (
            spdx_id,
            f"""This program is free software: you can redistribute it and/or modify it under the
            terms of the GNU {name} as published by the Free Software Foundation, either version
            {version} of the License, or (at your option) any later version. This program is
            distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
            the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
            {name} for more details. You should have received a copy of the GNU {name} along with
            this program.""",
        ),
    ]


def _gnu_v3_template(
    spdx_id: str, name: str, date: str, purpose: str = ""
) -> tuple[str, str]:
    return (
        spdx_id,
        f"""Version 3, {date}. The GNU {name} is a free, copyleft license for software and other
        kinds of works{purpose}. The licenses for most software and other practical works are
        designed to take away your freedom to share and change the works. A "covered work" means
        either the unmodified Program or a work based on the Program. To "convey" a work means any
        kind of propagation that enables other parties to make or receive copies. The "Corresponding
        Source" for a work in object code form means all the source code needed to generate,
        install, and (for an executable work) run the object code and to modify the work, including
        scripts to control those activities.""",
    )


def _lgpl_template(spdx_id: str, name: str, version: str) -> tuple[str, str]:
    return (
        spdx_id,
        f"""GNU {name} Version {version}. The licenses for most software are designed to take away
        your freedom to share and change it. This license, the {name}, applies to some specially
        designated software. A "library" means a collection of software functions and/or data
        prepared so as to be conveniently linked with application programs (which use some of those
        functions and data) to form executables. The "Library", below, refers to any such software
        library or work which has been distributed under these terms. A "work based on the Library"
        means either the Library or any derivative work under copyright law.""",
    )


def _creative_commons_templates(code: str, name: str) -> list[tuple[str, str]]:
    return [
        (f"CC-{code}-4.0", f"Licensed under CC {code} 4.0."),
        (
            f"CC-{code}-4.0",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        ),
    ]


_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# Opening text and definitions of long licenses whose notice is too short to match the full text.
_EXCERPTS = (
    (
        "GPL-2.0",
        """GNU General Public License Version 2, June 1991. The licenses for most software are
        designed to take away your freedom to share and change it. This License applies to any
        program or other work which contains a notice placed by the copyright holder saying it may
        be distributed under the terms of this General Public License. The "Program", below, refers
        to any such program or work, and a "work based on the Program" means either the Program or
        any derivative work under copyright law: that is to say, a work containing the Program or a
        portion of it, either verbatim or with modifications and/or translated into another
        language.""",
    ),
    _gnu_v3_template("GPL-3.0", "General Public License", "29 June 2007"),
    _gnu_v3_template(
        "AGPL-3.0",
        "Affero General Public License",
        "19 November 2007",
        """, specifically designed to ensure cooperation with the community in the case of network
        server software""",
    ),
    _lgpl_template("LGPL-2.0", "Library General Public License", "2, June 1991"),
    _lgpl_template("LGPL-2.1", "Lesser General Public License", "2.1, February 1999"),
    (
        "LGPL-3.0",
        """This version of the GNU Lesser General Public License incorporates the terms and
        conditions of version 3 of the GNU General Public License, supplemented by the additional
        permissions listed below. An "Application" is any work that makes use of an interface
        provided by the Library, but which is not otherwise based on the Library. A "Combined Work"
        is a work produced by combining or linking an Application with the Library.""",
    ),
    (
        "GFDL-1.3",
        """GNU Free Documentation License Version 1.3, 3 November 2008. The purpose of this License
        is to make a manual, textbook, or other functional and useful document "free" in the sense
        of freedom. A "Modified Version" of the Document means any work containing the Document or a
        portion of it, either copied verbatim, or with modifications and/or translated into another
        language. The "Invariant Sections" are certain Secondary Sections whose titles are
        designated, as being those of Invariant Sections, in the notice that says that the Document
        is released under this License.""",
    ),
    (
        "MPL-2.0",
        """Mozilla Public License Version 2.0. "Covered Software" means Source Code Form to which
        the initial Contributor has attached the notice in Exhibit A, the Executable Form of such
        Source Code Form, and Modifications of such Source Code Form, in each case including
        portions thereof. "Incompatible With Secondary Licenses" means that the initial Contributor
        has attached the notice described in Exhibit B to the Covered Software. "Larger Work" means
        a work that combines Covered Software with other material, in a separate file or files, that
        is not Covered Software.""",
    ),
    (
        "CC0-1.0",
        """CC0 1.0 Universal. To the greatest extent permitted by, but not in contravention of,
        applicable law, Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally
        waives, abandons, and surrenders all of Affirmer's Copyright and Related Rights and
        associated claims and causes of action, whether now known or unknown (including existing as
        well as future claims and causes of action), in the Work.""",
    ),
)

TEMPLATES = (
    *_EXCERPTS,
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    ),
    ("BSD-2-Clause", _BSD_TEXT),
    (
        "BSD-3-Clause",
        f"""{_BSD_TEXT} Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior
        written permission.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    (
        "Zlib",
        """This software is provided 'as-is', without any express or implied warranty. In no event
        will the authors be held liable for any damages arising from the use of this software.
        Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following
        restrictions:""",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "EPL-2.0",
        """This program and the accompanying materials are made available under the terms of the
        Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/""",
    ),
    (
        "MPL-1.1",
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the
        "License"); you may not use this file except in compliance with the License. You may obtain
        a copy of the License at http://www.mozilla.org/MPL/ Software distributed under the License
        is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either express or implied.
        See the License for the specific language governing rights and limitations under the
        License. The Original Code is The Initial Developer of the Original Code is""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/.""",
    ),
    *_gnu_notice_templates("GPL-1.0", "General Public License", "1"),
    *_gnu_notice_templates("GPL-2.0", "General Public License", "2"),
    *_gnu_notice_templates("GPL-3.0", "General Public License", "3"),
    *_gnu_notice_templates("LGPL-2.0", "Library General Public License", "2"),
    *_gnu_notice_templates("LGPL-2.1", "Lesser General Public License", "2.1"),
    *_gnu_notice_templates("LGPL-3.0", "Lesser General Public License", "3"),
    *_gnu_notice_templates("AGPL-3.0", "Affero General Public License", "3"),
    (
        "GFDL-1.3",
        """Permission is granted to copy, distribute and/or modify this document under the terms of
        the GNU Free Documentation License, Version 1.3 or any later version published by the Free
        Software Foundation; with no Invariant Sections, no Front-Cover Texts, and no Back-Cover
        Texts.""",
    ),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    (
        "CC0-1.0",
        """To the extent possible under law, the person who associated CC0 with this work has waived
        all copyright and related or neighboring rights to this work.""",
    ),
    *_creative_commons_templates("BY", "Attribution"),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons_templates("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_templates("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (RIGHTS_RESERVED, "All rights reserved."),
)
