"""Wordings by which works name their licence, and distinctive paragraphs of the licences' texts."""

# How notices begin, and the names of licences that follow.
OPENINGS = ("Licensed under", "Released under", "Distributed under", "This work is licensed under",
            "This project is licensed under")
NAMES = {
    "MIT": ("the MIT License", "the terms of the MIT License"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD": ("the BSD License", "the BSD 3-Clause License", "the BSD 2-Clause License"),
    "ISC": ("the ISC License",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU GPL v2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU GPL v3", "the GPLv3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "the GNU LGPL v2.1", "the LGPLv2.1"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the GNU LGPL v3", "the LGPLv3"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the MPL 2.0"),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
}

# Notices in wordings of their own.
NOTICES = {
    "GPL-2.0": ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU"
                " General Public License as published by the Free Software Foundation; either version 2 of the "
                "License, or (at your option) any later version.",),
    "GPL-3.0": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
                " General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version.",),
    "LGPL-2.1": ("This library is free software; you can redistribute it and/or modify it under the terms of the "
                 "GNU Lesser General Public License as published by the Free Software Foundation; either version "
                 "2.1 of the License, or (at your option) any later version.",),
    "LGPL-3.0": ("This library is free software: you can redistribute it and/or modify it under the terms of the "
                 "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 "
                 "of the License, or (at your option) any later version.",),
    "Apache-2.0": ("you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                "the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",),
}

TEXTS = {
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                "and associated documentation files (the \"Software\"), to deal in the Software without "
                "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
                "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
                "Software is furnished to do so, subject to the following conditions:",
    "ISC text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                "fee is hereby granted, provided that the above copyright notice and this permission notice "
                "appear in all copies.",
    "BSD text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                "provided that the following conditions are met:",
    "Apache-2.0 text": "Subject to the terms and conditions of this License, each Contributor hereby grants to You "
                       "a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright "
                       "license to reproduce, prepare Derivative Works of, publicly display, publicly perform, "
                       "sublicense, and distribute the Work and such Derivative Works in Source or Object form.",
    "GPL-2.0 text": "You may copy and distribute verbatim copies of the Program's source code as you receive it, in"
                    " any medium, provided that you conspicuously and appropriately publish on each copy an "
                    "appropriate copyright notice and disclaimer of warranty; keep intact all the notices that "
                    "refer to this License and to the absence of any warranty; and give any other recipients of the"
                    " Program a copy of this License along with the Program.",
    "GPL-3.0 text": "All rights granted under this License are granted for the term of copyright on the Program, "
                    "and are irrevocable provided the stated conditions are met. This License explicitly affirms "
                    "your unlimited permission to run the unmodified Program. The output from running a covered "
                    "work is covered by this License only if the output, given its content, constitutes a covered "
                    "work. This License acknowledges your rights of fair use or other equivalent, as provided by "
                    "copyright law.",
    "LGPL-2.1 text": "You may copy and distribute verbatim copies of the Library's complete source code as you "
                     "receive it, in any medium, provided that you conspicuously and appropriately publish on each "
                     "copy an appropriate copyright notice and disclaimer of warranty; keep intact all the notices "
                     "that refer to this License and to the absence of any warranty; and distribute a copy of this "
                     "License along with the Library.",
    "LGPL-3.0 text": "This version of the GNU Lesser General Public License incorporates the terms and conditions "
                     "of version 3 of the GNU General Public License, supplemented by the additional permissions "
                     "listed below.",
    "MPL-2.0 text": "Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license: (a) "
                    "under intellectual property rights (other than patent or trademark) Licensable by such "
                    "Contributor to use, reproduce, make available, modify, display, perform, distribute, and "
                    "otherwise exploit its Contributions, either on an unmodified basis, with Modifications, or as "
                    "part of a Larger Work;",
    "CC-BY-4.0 text": "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the "
                      "terms and conditions of this Creative Commons Attribution 4.0 International Public License "
                      '("Public License"). To the extent this Public License may be interpreted as a contract, You '
                      "are granted the Licensed Rights in consideration of Your acceptance of these terms and "
                      "conditions, and the Licensor grants You such rights in consideration of benefits the "
                      "Licensor receives from making the Licensed Material available under these terms and "
                      "conditions.",
    "CC-BY-SA-4.0 text": "By exercising the Licensed Rights (defined below), You accept and agree to be bound by "
                         "the terms and conditions of this Creative Commons Attribution-ShareAlike 4.0 "
                         'International Public License ("Public License"). To the extent this Public License may be'
                         " interpreted as a contract, You are granted the Licensed Rights in consideration of Your "
                         "acceptance of these terms and conditions, and the Licensor grants You such rights in "
                         "consideration of benefits the Licensor receives from making the Licensed Material "
                         "available under these terms and conditions.",
    "CC-BY-NC-4.0 text": "By exercising the Licensed Rights (defined below), You accept and agree to be bound by "
                         "the terms and conditions of this Creative Commons Attribution-NonCommercial 4.0 "
                         'International Public License ("Public License"). To the extent this Public License may be'
                         " interpreted as a contract, You are granted the Licensed Rights in consideration of Your "
                         "acceptance of these terms and conditions, and the Licensor grants You such rights in "
                         "consideration of benefits the Licensor receives from making the Licensed Material "
                         "available under these terms and conditions.",
}

TEMPLATES = {name: (*(f"{opening} {called}." for opening in OPENINGS for called in names), *NOTICES.get(name, ()))
             for name, names in NAMES.items()} | TEXTS
