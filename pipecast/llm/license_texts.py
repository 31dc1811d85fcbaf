"""Sentences by which the texts of licenses, and the notices that they ask for, are known.

Each has a label, a keyword that stands in it, and an expression over lower-case words without
punctuation. Listed are sentences that set a license apart from others; one that the licenses of
a family share has the label of the family.
"""

SENTENCES = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "copyright", "the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions"),
    ("mit", "copyright", "in no event shall the authors or copyright holders be liable for any claim damages or other liability"),
    ("mit", "sublicense", "use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("x11", "consortium", "the name of the x consortium shall not be used in advertising or otherwise to promote the sale"),
    ("curl", "copyright", "the name of a copyright holder shall not be used in advertising or otherwise to promote the sale"),
    ("isc", "copyright", "distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("0bsd", "hereby", "distribute this software for any purpose with or without fee is hereby granted the software is provided as is"),
    ("hpnd", "hereby", "distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd", "copyright", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "copyright", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "copyright", "this software is provided by the copyright holders and contributors as is"),
    ("bsd-3-clause", "copyright", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display the following (?:acknowledgement|acknowledgment)"),
    ("bsd-3-clause-clear", "license", "no express or implied licenses to any party s patent rights are granted by this license"),
    ("ncsa", "copyright", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimers"),
    ("ncsa", "license", "university of illinois ncsa open source license"),
    ("apache-1.1", "redistribution", "documentation included with the redistribution if any must include the following (?:acknowledgement|acknowledgment)"),
    ("apache-2", "license", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("apache-2", "license", "you may obtain a copy of the license at (?:http|https) www apache org licenses license 2 0"),
    ("apache-2", "license", "licensed to the apache software foundation asf under one or more contributor license agreements"),
    ("apache-2", "license", "contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("apache-2", "license", "you must give any other recipients of the work or derivative works a copy of this license"),
    ("apache-2", "licensor", "intentionally submitted to licensor for inclusion in the work by the copyright owner"),
    ("gpl-1-or-later", "license", "gnu general public license as published by the free software foundation either version 1 or at your option any later version"),
    ("gpl-2-or-later", "license", "gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version"),
    ("gpl-3-or-later", "license", "gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("gpl-2-only", "license", "gnu general public license version 2 as published by the free software foundation"),
    ("gpl-3-only", "license", "gnu general public license version 3 as published by the free software foundation"),
    ("gpl", "license", "you should have received a copy of the gnu general public license along with this program"),
    ("gpl", "license", "see the gnu general public license for more details"),
    ("gpl-2", "license", "this license applies to any program or other work which contains a notice placed by the copyright holder"),
    ("gpl-3", "license", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("gpl-with-classpath-exception", "license", "the terms and conditions of the gnu general public license cover the whole combination"),
    ("lgpl-2-or-later", "license", "gnu library general public license as published by the free software foundation either version 2 of the license or at your option any later"),
    ("lgpl-2.1-or-later", "license", "lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later"),
    ("lgpl-3-or-later", "license", "lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("lgpl", "license", "you should have received a copy of the gnu lesser general public license along with this (?:library|program)"),
    ("lgpl", "license", "see the gnu lesser general public license for more details"),
    ("lgpl-2.1", "license", "this license the lesser general public license applies to some specially designated software packages"),
    ("lgpl-2.1", "license", "license agreement applies to any software library or other program which contains a notice placed by the copyright holder"),
    ("lgpl-3", "license", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("agpl-3-or-later", "license", "affero general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("agpl-3", "license", "you should have received a copy of the gnu affero general public license along with this program"),
    ("agpl-3", "license", "see the gnu affero general public license for more details"),
    ("agpl-3", "license", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("gfdl", "license", "copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("gfdl", "license", "a copy of the license is included in the section entitled gnu free documentation license"),
    ("mpl-2", "license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("mpl-2-no-copyleft-exception", "license", "this source code form is incompatible with secondary licenses as defined by the mozilla public license"),
    ("mpl-1.1", "license", "the contents of this file are subject to the mozilla public license version 1 1 the license"),
    ("mpl-1", "license", "the contents of this file are subject to the mozilla public license version 1 0 the license"),
    ("npl-1.1", "license", "the contents of this file are subject to the netscape public license version 1 1 the license"),
    ("cddl", "license", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("cddl", "license", "include this cddl header in each file and include the license file"),
    ("epl-1", "license", "made available under the terms of the eclipse public license v1 0 which accompanies this distribution"),
    ("epl-2", "license", "made available under the terms of the eclipse public license 2 0 which is available at"),
    ("epl", "license", "the accompanying program is provided under the terms of this eclipse public license agreement any use"),
    ("cpl-1", "license", "the accompanying program is provided under the terms of this common public license agreement any use"),
    ("eupl-1.1", "licensed", "licensed under the eupl version 1 1"),
    ("eupl-1.2", "licensed", "licensed under the eupl version 1 2"),
    ("cecill", "license", "this software is governed by the cecill license under french law and abiding by the rules of distribution of free software"),
    ("cecill-b", "license", "this software is governed by the cecill b license under french law"),
    ("cecill-c", "license", "this software is governed by the cecill c license under french law"),
    ("boost-1", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("boost-1", "license", "distributed under the boost software license version 1 0 see accompanying file"),
    ("zlib", "warranty", "without any express or implied warranty in no event will the authors be held liable for any damages"),
    ("zlib", "redistribute", "commercial applications and to alter it and redistribute it freely subject to the following restrictions"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("libpng", "copyright", "this copyright notice may not be removed or altered from any source or altered source distribution"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "copyright", "authors of this software dedicate any and all copyright interest in the software to the public domain"),
    ("cc0", "copyright", "has waived all copyright and related or neighboring rights"),
    ("wtfpl", "license", "do what the fuck you want to public license"),
    ("artistic-1", "copyright", "such that the copyright holder maintains some semblance of artistic control over the development of the package"),
    ("artistic-2", "license", "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("perl", "redistribute", "redistribute it and or modify it under the same terms as perl(?: 5)?(?: itself)?"),
    ("psf-2", "license", "this license agreement is between the python software foundation psf and the individual or organization licensee"),
    ("psf-2", "license", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("php-3", "license", "this source file is subject to version 3 (?:0|01) of the php license"),
    ("ruby", "copyrighted", "ruby is copyrighted free software by yukihiro matsumoto"),
    ("openssl", "openssl", "this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("ssleay", "cryptographic", "this product includes cryptographic software written by eric young"),
    ("postgresql", "copyright", "without a written agreement is hereby granted provided that the above copyright notice and this paragraph"),
    ("afl-3", "license", "licensed under the academic free license version 3 0"),
    ("osl-3", "license", "licensed under the open software license version 3 0"),
    ("ms-pl", "license", "microsoft public license ms pl"),
    ("ms-rl", "license", "you must provide recipients the source code to that file along with a copy of this license"),
    ("upl-1", "copyright", "free of charge and under any and all copyright rights in the software"),
    ("unicode", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of the unicode data files"),
    ("ofl-1.1", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("ofl-1.1", "license", "this font software is licensed under the sil open font license version 1 1"),
    ("bitstream-vera", "license", "permission is hereby granted free of charge to any person obtaining a copy of the fonts accompanying this license"),
    ("lppl-1", "license", "under the conditions of the latex project public license either version 1 (?:2|3|3c) of this license or at your option any later version"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "license", "the beer ware license revision 42"),
    ("sspl-1", "license", "under the terms of the server side public license version 1"),
    ("elastic-2", "license", "licensed under the elastic license 2 0"),
    ("busl-1.1", "license", "use of this software is governed by the business source license"),
    ("busl-1.1", "licensor", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use"),
    ("commons-clause", "license", "commons clause license condition v1 0"),
    ("polyform-noncommercial", "license", "polyform noncommercial license 1 0 0"),
    ("cc-by", "license", "licensed under a creative commons attribution(?: [1-4] \\d)?(?: international| unported| generic)? license"),
    ("cc-by-sa", "license", "licensed under a creative commons attribution (?:share alike|sharealike)(?: [1-4] \\d)?(?: international| unported| generic)? license"),
    ("cc-by-nd", "license", "licensed under a creative commons attribution (?:no derivatives|noderivatives|noderivs)(?: [1-4] \\d)?(?: international| unported| generic)? license"),
    ("cc-by-nc", "license", "licensed under a creative commons attribution (?:non commercial|noncommercial)(?: [1-4] \\d)?(?: international| unported| generic)? license"),
    ("cc-by-nc-sa", "license", "licensed under a creative commons attribution (?:non commercial|noncommercial) (?:share alike|sharealike)(?: [1-4] \\d)?(?: international| unported| generic)? license"),
    ("cc-by-nc-nd", "license", "licensed under a creative commons attribution (?:non commercial|noncommercial) (?:no derivatives|noderivatives|noderivs)(?: [1-4] \\d)?(?: international| unported| generic)? license"),
]
