"""Signatures of licences, as regular expressions over words.

A text is matched as its words in lower case with single spaces between: marks are
gone, so version 2.0 reads "2 0". A line is label | keyword | priority | pattern. A rule only
runs on texts that contain its keyword, so every text that a pattern matches must contain it.
The one exception is "open rail": alone these are everyday words, and they only count
in a text that also has "openrail". Priorities: 4 identifiers, 3 passages of licence texts
and grants, 2 full names, 1 short names.
"""

RULES = r"""
mit | mit | 4 | spdx license identifier mit
mit | mit | 3 | (?:licensed|released|distributed|available|published) under (?:the )?(?:terms of the )?mit licen[sc]e
mit | permission is hereby | 3 | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | mit | 2 | mit licen[sc]e
mit | expat | 2 | expat licen[sc]e
mit | mit | 1 | licen[sc]e mit
mit-0 | mit | 4 | spdx license identifier mit 0
mit-0 | mit | 2 | mit no attribution(?: licen[sc]e)?
apache-2 | apache | 4 | spdx license identifier apache 2 0
apache-2 | apache | 3 | licensed under (?:the )?apache licen[sc]e version 2(?: 0)?
apache-2 | apache | 3 | you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0
apache-2 | apache | 2 | apache(?: software)? licen[sc]e (?:version |v ?)?2(?: 0)?
apache-2 | apache | 2 | apache 2(?: 0)? licen[sc]e
apache-2 | apache | 1 | (?:apache 2 0|apache licen[sc]e v2)
apache-2 | asl 2 0 | 1 | asl 2 0
apache-1.1 | apache | 4 | spdx license identifier apache 1 1
apache-1.1 | apache | 2 | apache(?: software)? licen[sc]e (?:version |v ?)?1 1
apache-1.0 | apache | 2 | apache(?: software)? licen[sc]e (?:version |v ?)?1 0
apache | apache | 1 | apache licen[sc]e
gpl-3 | gpl | 4 | spdx license identifier gpl 3 0(?: only| or later)?
gpl-3 | general public | 3 | licensed under (?:the )?(?:terms of the )?gnu general public licen[sc]e (?:as published by the free software foundation )?(?:either )?version 3
gpl-3 | general public | 2 | gnu general public licen[sc]e (?:version |v ?)?3(?: 0)?
gpl-3 | gpl | 1 | (?:gnu )?gpl ?v?(?:ersion )?3(?: 0)?
gpl-2 | gpl | 4 | spdx license identifier gpl 2 0(?: only| or later)?
gpl-2 | general public | 3 | gnu general public licen[sc]e as published by the free software foundation (?:either )?version 2
gpl-2 | general public | 2 | gnu general public licen[sc]e (?:version |v ?)?2(?: 0)?
gpl-2 | gpl | 1 | (?:gnu )?gpl ?v?(?:ersion )?2(?: 0)?
gpl-1 | gpl | 4 | spdx license identifier gpl 1 0(?: only| or later)?
gpl-1 | general public | 2 | gnu general public licen[sc]e (?:version |v ?)?1(?: 0)?
gpl | general public | 3 | this program is free software you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e
gpl | general public | 1 | gnu general public licen[sc]e
gpl | gpl | 1 | (?:under the gpl|gnu gpl|gpl licensed|gpl licen[sc]e)
lgpl-3 | lgpl | 4 | spdx license identifier lgpl 3 0(?: only| or later)?
lgpl-3 | lesser general | 2 | gnu lesser general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version |v ?)?3(?: 0)?
lgpl-3 | lgpl | 1 | (?:gnu )?lgpl ?v?(?:ersion )?3(?: 0)?
lgpl-2.1 | lgpl | 4 | spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-2.1 | lesser general | 2 | gnu lesser general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version |v ?)?2 1
lgpl-2.1 | lgpl | 1 | (?:gnu )?lgpl ?v?(?:ersion )?2 1
lgpl-2 | lgpl | 4 | spdx license identifier lgpl 2 0(?: only| or later)?
lgpl-2 | library general | 2 | gnu library general public licen[sc]e(?: (?:version |v ?)?2(?: 0)?)?
lgpl | lesser general | 1 | gnu lesser general public licen[sc]e
lgpl | lgpl | 1 | (?:under the lgpl|gnu lgpl|lgpl licen[sc]e)
agpl-3 | agpl | 4 | spdx license identifier agpl 3 0(?: only| or later)?
agpl-3 | affero | 2 | gnu affero general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version |v ?)?3(?: 0)?
agpl-3 | agpl | 1 | (?:gnu )?agpl ?v?(?:ersion )?3(?: 0)?
agpl | affero | 1 | (?:gnu )?affero general public licen[sc]e
gfdl-1.3 | gfdl | 4 | spdx license identifier gfdl 1 3(?: only| or later)?
gfdl-1.3 | free documentation | 2 | gnu free documentation licen[sc]e (?:version |v ?)?1 3
gfdl-1.2 | free documentation | 2 | gnu free documentation licen[sc]e (?:version |v ?)?1 2
gfdl-1.1 | free documentation | 2 | gnu free documentation licen[sc]e (?:version |v ?)?1 1
gfdl | free documentation | 1 | gnu free documentation licen[sc]e
bsd-2-clause | bsd | 4 | spdx license identifier bsd 2 clause
bsd-2-clause | bsd | 2 | (?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)(?: licen[sc]e)
bsd-3-clause | bsd | 4 | spdx license identifier bsd 3 clause
bsd-3-clause | bsd | 2 | (?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|revised bsd|modified bsd)(?: licen[sc]e)
bsd-3-clause | neither the name | 3 | neither the name of [^|]{1,80}? nor the names of its contributors may be used to endorse or promote products
bsd-4-clause | bsd | 4 | spdx license identifier bsd 4 clause
bsd-4-clause | all advertising | 3 | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-4-clause | bsd | 2 | (?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[sc]e)
0bsd | 0bsd | 4 | spdx license identifier 0bsd
0bsd | bsd | 2 | (?:zero clause bsd|bsd zero clause)(?: licen[sc]e)?
bsd | redistribution and use | 3 | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd | bsd | 1 | (?:bsd licen[sc]e|bsd licensed|bsd style licen[sc]e)
isc | isc | 4 | spdx license identifier isc
isc | permission to use | 3 | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | isc | 2 | isc licen[sc]e
mpl-2.0 | mpl | 4 | spdx license identifier mpl 2 0
mpl-2.0 | mozilla public | 3 | this source code form is subject to the terms of the mozilla public licen[sc]e v 2 0
mpl-2.0 | mozilla public | 2 | mozilla public licen[sc]e (?:version |v ?)?2(?: 0)?
mpl-1.1 | mpl | 4 | spdx license identifier mpl 1 1
mpl-1.1 | mozilla public | 2 | mozilla public licen[sc]e (?:version |v ?)?1 1
mpl-1.0 | mozilla public | 2 | mozilla public licen[sc]e (?:version |v ?)?1 0
mpl | mozilla public | 1 | mozilla public licen[sc]e
epl-2.0 | epl | 4 | spdx license identifier epl 2 0
epl-2.0 | eclipse public | 2 | eclipse public licen[sc]e (?:version |v ?)?2(?: 0)?
epl-1.0 | epl | 4 | spdx license identifier epl 1 0
epl-1.0 | eclipse public | 2 | eclipse public licen[sc]e (?:version |v ?)?1(?: 0)?
epl | eclipse public | 1 | eclipse public licen[sc]e
edl-1.0 | eclipse distribution | 2 | eclipse distribution licen[sc]e(?: (?:version |v ?)?1 0)?
cpl-1.0 | common public | 2 | common public licen[sc]e(?: (?:version |v ?)?1 0)?
ipl-1.0 | ibm public | 2 | ibm public licen[sc]e(?: (?:version |v ?)?1 0)?
cddl-1.1 | common development | 2 | common development and distribution licen[sc]e (?:version |v ?)?1 1
cddl-1.0 | common development | 2 | common development and distribution licen[sc]e(?: (?:version |v ?)?1 0)?
cddl-1.0 | cddl | 1 | cddl(?: licen[sc]e)?(?: 1 0)?
eupl-1.2 | eupl | 4 | spdx license identifier eupl 1 2
eupl-1.2 | european union public | 2 | european union public licen[sc]e (?:version |v ?)?1 2
eupl-1.1 | european union public | 2 | european union public licen[sc]e (?:version |v ?)?1 1
eupl | european union public | 1 | european union public licen[sc]e
cecill-2.1 | cecill | 2 | cecill (?:free software licen[sc]e agreement )?(?:version |v ?)?2 1
cecill-b | cecill | 2 | cecill b(?: licen[sc]e)?
cecill-c | cecill | 2 | cecill c(?: licen[sc]e)?
cecill | cecill | 1 | cecill(?: licen[sc]e)?
artistic-2.0 | artistic | 4 | spdx license identifier artistic 2 0
artistic-2.0 | artistic | 2 | artistic licen[sc]e (?:version |v ?)?2(?: 0)?
artistic-1.0 | artistic | 2 | artistic licen[sc]e (?:version |v ?)?1(?: 0)?
artistic | same terms as perl | 3 | (?:free software )?you can redistribute it and or modify it under the same terms as perl itself
artistic | artistic | 1 | artistic licen[sc]e
bsl-1.0 | bsl | 4 | spdx license identifier bsl 1 0
bsl-1.0 | boost software | 2 | boost software licen[sc]e(?: (?:version |v ?)?1 0)?
busl-1.1 | business source | 2 | business source licen[sc]e(?: (?:version |v ?)?1 1)?
zlib | zlib | 4 | spdx license identifier zlib
zlib | as is without any express | 3 | this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software
zlib | zlib | 2 | zlib(?: libpng)? licen[sc]e
libpng | libpng | 2 | libpng licen[sc]e(?: version 2)?
libpng | png reference | 2 | png reference library licen[sc]e(?: version 2)?
unlicense | unlicense | 4 | spdx license identifier unlicense
unlicense | unencumbered | 3 | this is free and unencumbered software released into the public domain
unlicense | unlicense | 1 | the unlicense
wtfpl | wtfpl | 1 | wtfpl
wtfpl | what the | 2 | do what the \w+ you want to public licen[sc]e
cc0-1.0 | cc0 | 4 | spdx license identifier cc0 1 0
cc0-1.0 | cc0 | 2 | (?:creative commons )?cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1.0 | creative commons | 2 | creative commons (?:zero|public domain dedication)(?: v?1 0)?(?: universal)?
cc-pdm | public domain mark | 2 | (?:creative commons )?public domain mark(?: 1 0)?
public-domain | public domain | 3 | (?:dedicated|released|placed|released it|placed it) (?:in|into|to) the public domain
public-domain | public domain | 2 | this (?:work|text|file|image|software) is in the public domain
cc-by-nc-nd | cc by | 2 | cc by nc nd(?: [1-4] [05])?
cc-by-nc-nd | noncommercial | 2 | (?:creative commons )?attribution noncommercial no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?
cc-by-nc-sa | cc by | 2 | cc by nc sa(?: [1-4] [05])?
cc-by-nc-sa | noncommercial | 2 | (?:creative commons )?attribution noncommercial share ?alike(?: [1-4] [05])?
cc-by-nc | cc by | 3 | licensed under (?:a |the )?(?:creative commons )?cc by nc(?: [1-4] [05])?(?! (?:nd|sa))
cc-by-nc | cc by | 2 | cc by nc(?: [1-4] [05])?
cc-by-nc | noncommercial | 2 | (?:creative commons )?attribution noncommercial(?: [1-4] [05])?
cc-by-nd | cc by | 2 | cc by nd(?: [1-4] [05])?
cc-by-nd | creative commons | 2 | creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?
cc-by-sa | cc by | 2 | cc by sa(?: [1-4] [05])?
cc-by-sa | creative commons | 2 | creative commons attribution share ?alike(?: [1-4] [05])?
cc-by | cc by | 2 | cc by(?: [1-4] [05])?
cc-by | creative commons | 2 | creative commons attribution(?: [1-4] [05])?(?: international)?(?: licen[sc]e)?
cc | creative commons | 1 | creative commons(?: public)? licen[sc]e
odbl-1.0 | open database | 2 | open database licen[sc]e(?: (?:version |v ?)?1 0)?
odbl-1.0 | odbl | 1 | odbl(?: 1 0)?
odc-by-1.0 | open data commons | 2 | open data commons attribution licen[sc]e(?: (?:version |v ?)?1 0)?
pddl-1.0 | public domain dedication | 2 | open data commons public domain dedication (?:and )?licen[sc]e
ogl-uk-3.0 | open government | 2 | open government licen[sc]e (?:version |v ?)?3(?: 0)?
ogl-uk-2.0 | open government | 2 | open government licen[sc]e (?:version |v ?)?2(?: 0)?
ogl | open government | 1 | open government licen[sc]e
etalab-2.0 | licence ouverte | 2 | (?:etalab )?licence ouverte (?:version |v ?)?2 0
etalab-2.0 | open licence | 2 | (?:etalab )?open licence (?:version |v ?)?2 0
etalab | licence ouverte | 1 | licence ouverte
dl-de-by-2.0 | datenlizenz | 2 | datenlizenz deutschland namensnennung(?: version)? 2 0
dl-de-zero-2.0 | datenlizenz | 2 | datenlizenz deutschland zero(?: version)? 2 0
cdla-permissive-2.0 | community data | 2 | community data licen[sc]e agreement permissive(?: version)? 2 0
cdla-permissive-1.0 | community data | 2 | community data licen[sc]e agreement permissive(?: version 1 0)?
cdla-sharing-1.0 | community data | 2 | community data licen[sc]e agreement sharing(?: version 1 0)?
psf-2.0 | python software | 2 | python software foundation licen[sc]e(?: (?:version|agreement) ?2?)?
psf-2.0 | psf | 2 | psf licen[sc]e(?: (?:version|agreement) ?2?)?
python-2.0 | python | 4 | spdx license identifier python 2 0
php-3.01 | php | 2 | php licen[sc]e (?:version |v ?)?3 01
php-3.0 | php | 2 | php licen[sc]e(?: (?:version |v ?)?3 0)?
ruby | ruby | 2 | (?:ruby licen[sc]e|same terms as ruby)
openssl | openssl | 2 | openssl licen[sc]e
openssl | openssl | 3 | this product includes software developed by the openssl project
ssleay | ssleay | 2 | (?:original )?ssleay licen[sc]e
curl | curl | 2 | curl licen[sc]e
x11 | x11 | 2 | x11 licen[sc]e
x11 | x consortium | 3 | except as contained in this notice the name of the x consortium shall not be used
ncsa | ncsa | 2 | (?:university of illinois )?ncsa open source licen[sc]e
ncsa | ncsa | 1 | ncsa licen[sc]e
w3c | w3c | 2 | w3c (?:software )?(?:notice and )?(?:document )?licen[sc]e
ofl-1.1 | sil open font | 2 | sil open font licen[sc]e(?: (?:version |v ?)?1 1)?
ofl-1.1 | ofl | 4 | spdx license identifier ofl 1 1
ofl-1.0 | sil open font | 2 | sil open font licen[sc]e (?:version |v ?)?1 0
ufl-1.0 | ubuntu font | 2 | ubuntu font licen[sc]e(?: (?:version |v ?)?1 0)?
freetype | freetype | 2 | freetype(?: project)? licen[sc]e
ijg | independent jpeg | 3 | this software is based in part on the work of the independent jpeg group
icu | icu | 2 | icu licen[sc]e
unicode | unicode | 2 | unicode (?:inc )?licen[sc]e(?: agreement)?(?: v3)?
sleepycat | sleepycat | 2 | sleepycat licen[sc]e
sleepycat | berkeley database | 2 | berkeley database licen[sc]e
postgresql | postgresql | 2 | postgresql licen[sc]e
vim | vim | 2 | vim licen[sc]e
tcl | tcl | 2 | tcl(?: tk)? licen[sc]e
osl-3.0 | open software | 2 | open software licen[sc]e(?: (?:version |v ?)?3 0)?
afl-3.0 | academic free | 2 | academic free licen[sc]e (?:version |v ?)?3 0
afl-2.1 | academic free | 2 | academic free licen[sc]e (?:version |v ?)?2 1
afl | academic free | 1 | academic free licen[sc]e
ecl-2.0 | educational community | 2 | educational community licen[sc]e(?: (?:version |v ?)?2 0)?
ms-pl | microsoft public | 2 | microsoft public licen[sc]e
ms-rl | microsoft reciprocal | 2 | microsoft reciprocal licen[sc]e
apsl-2.0 | apple public | 2 | apple public source licen[sc]e(?: (?:version |v ?)?2 0)?
npl-1.1 | netscape public | 2 | netscape public licen[sc]e(?: (?:version |v ?)?1 1)?
qpl-1.0 | q public | 2 | q public licen[sc]e(?: (?:version |v ?)?1 0)?
lppl-1.3c | latex project | 2 | latex project public licen[sc]e (?:version |v ?)?1 3c?
lppl | latex project | 1 | latex project public licen[sc]e
mulan-2.0 | mulan | 2 | mulan (?:psl|permissive software licen[sc]e) ?(?:version |v ?)?2
upl-1.0 | universal permissive | 2 | universal permissive licen[sc]e(?: (?:version |v ?)?1 0)?
blueoak-1.0.0 | blue oak | 2 | blue oak model licen[sc]e(?: 1 0 0)?
sspl-1.0 | server side public | 2 | server side public licen[sc]e(?: (?:version |v ?)?1)?
elastic-2.0 | elastic | 2 | elastic licen[sc]e(?: 2 0)?
commons-clause | commons clause | 2 | commons clause(?: licen[sc]e)?(?: condition)?
polyform-nc-1.0.0 | polyform | 2 | polyform noncommercial licen[sc]e(?: 1 0 0)?
polyform-sb-1.0.0 | polyform | 2 | polyform small business licen[sc]e(?: 1 0 0)?
parity-7.0.0 | parity public | 2 | parity public licen[sc]e(?: 7 0 0)?
hippocratic-2.1 | hippocratic | 2 | hippocratic licen[sc]e(?: 2 1)?
json | good not evil | 3 | the software shall be used for good not evil
beerware | beer | 2 | beer ?ware licen[sc]e
beerware | buy me a beer | 3 | if we meet some day and you think this stuff is worth it you can buy me a beer in return
openrail-m | openrail | 2 | (?:creativeml |bigscience )?open ?rail(?: m)?(?: licen[sc]e)?
openrail-m | open rail | 2 | (?:(?:creativeml |bigscience )open rail(?: m)?(?: licen[sc]e)?|open rail(?: m| licen[sc]e| m licen[sc]e))
bloom-rail-1.0 | bigscience | 2 | bigscience (?:bloom )?rail (?:licen[sc]e )?(?:version |v ?)?1 0
ogc-1.0 | geospatial consortium | 2 | open geospatial consortium(?: software)? licen[sc]e
nasa-1.3 | nasa open | 2 | nasa open source agreement(?: (?:version |v ?)?1 3)?
cern-ohl-s-2.0 | cern | 2 | cern open hardware licen[sc]e (?:version |v ?)?2 strongly reciprocal
cern-ohl-w-2.0 | cern | 2 | cern open hardware licen[sc]e (?:version |v ?)?2 weakly reciprocal
cern-ohl-p-2.0 | cern | 2 | cern open hardware licen[sc]e (?:version |v ?)?2 permissive
cern-ohl | cern | 1 | cern open hardware licen[sc]e
free-art-1.3 | free art | 2 | free art licen[sc]e(?: 1 3)?
free-art-1.3 | licence art libre | 2 | licence art libre(?: 1 3)?
opl-1.0 | open publication | 2 | open publication licen[sc]e(?: (?:version |v ?)?1 0)?
proprietary | all rights reserved | 2 | all rights reserved
proprietary | proprietary and confidential | 3 | (?:unauthori[sz]ed copying of this file via any medium is strictly prohibited )?proprietary and confidential
proprietary | may be reproduced | 3 | no part of this (?:publication|book|work|document) may be reproduced
proprietary | personal use only | 2 | for personal use only
"""
