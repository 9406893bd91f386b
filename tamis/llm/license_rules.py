"""Signatures of software and content licences, as regular expressions over normalised text.

Texts are normalised to lower-case words of letters and digits with one space between them: "Apache-2.0" is written
``apache 2 0``. A line holds keywords, of which a text needs one for the rule to be tried, the licence's label and how
texts write it. ``@`` stands for up to three words of any kind.
"""

# Sentences that only a licence's own text or its standard notice holds.
SENTENCES = r"""
documentation   mit           permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation
substantial     mit           the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
restriction     mit-0         permission is hereby granted free of charge @ to deal in the software without restriction @ without limitation the rights
advertising     x11           except as contained in this notice the name of @ shall not be used in advertising or otherwise to promote
distribute      isc           permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
distribute      0bsd          permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
redistribution  bsd           redistribution and use in source and binary forms with or without modification are permitted
products        bsd-3-clause  neither the name of (?:\S+ ){1,12}may be used to endorse or promote products derived from this software
advertising     bsd-4-clause  all advertising materials mentioning features or use of this software must display the following acknowledg
compliance      apache-2.0    you may not use this file except in compliance with the license you may obtain a copy of the license at
reproduction    apache-2.0    terms and conditions for use reproduction and distribution 1 definitions
redistribution  apache-1.1    the end user documentation included with the redistribution if any must include the following acknowledg
gnu             gpl           you can redistribute it and or modify it under the terms of the gnu general public license
distributed     gpl           this program is distributed in the hope that it will be useful but without any warranty
gnu             gpl-2.0       gnu general public license version 2 june 1991
gnu             gpl-3.0       gnu general public license version 3 29 june 2007
gnu             lgpl          you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
lesser          lgpl-2.1      gnu lesser general public license version 2 1 february 1999
lesser          lgpl-3.0      gnu lesser general public license version 3 29 june 2007
affero          agpl-3.0      under the terms of the gnu affero general public license
affero          agpl-3.0      gnu affero general public license version 3 19 november 2007
mozilla         mpl-2.0       this source code form is subject to the terms of the mozilla public license v 2 0
mozilla         mpl-1.1       the contents of this file are subject to the mozilla public license version 1 1
eclipse         epl           made available under the terms of the eclipse public license
subject         cddl          the contents of this file are subject to the terms of the common development and distribution license
available       cpl-1.0       made available under the terms of the common public license
licensed        eupl          licensed under the eupl
boost           bsl-1.0       distributed under the boost software license version 1 0
organization    bsl-1.0       permission is hereby granted free of charge to any person or organization obtaining a copy of the software
misrepresented  zlib          altered source versions must be plainly marked as such and must not be misrepresented as being the original software
arising         zlib          in no event will the authors be held liable for any damages arising from the use of this software
unencumbered    unlicense     this is free and unencumbered software released into the public domain
fuck            wtfpl         do what the fuck you want to public license
neighboring     cc0           has waived all copyright and related or neighboring rights to this work
possible        cc0           to the extent possible under law @ has waived all copyright
licensed        ofl-1.1       this font software is licensed under the sil open font license
package         ofl-1.1       the font software may be sold as part of a larger software package but no copy of one or more of the font software
foundation      psf-2.0       python software foundation license version 2
documentation   postgresql    permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
restriction     ncsa          to deal with the software without restriction
permitted       artistic-2.0  you are permitted to use and create works based on the package
gnu             gfdl          permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
accompanying    ms-pl         this license governs use of the accompanying software if you use the software you accept this license
distribute      curl          permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided
developed       openssl       this product includes software developed by the openssl project
business        bsl-1.1       business source license 1 1 @ parameters
managed         elastic-2.0   you may not provide the software to third parties as a hosted or managed service
functionality   sspl-1.0      if you make the functionality of the program or a modified version available to third parties as a service
reserved        proprietary   all rights reserved @ (?:no part|unauthori[sz]ed)
prohibited      proprietary   unauthori[sz]ed copying of this file via any medium is strictly prohibited
"""

# Names of licences together with a version or variant.
VERSIONS = r"""
affero,agpl         agpl-3.0      (?:gnu )?(?:affero general public licen[cs]e|agpl) ?(?:version |v)?3(?: 0)?
general,gpl         gpl-1.0       (?:gnu )?(?:general public licen[cs]e|gpl) ?(?:version |v)?1(?: 0)?
general,gpl         gpl-2.0       (?:gnu )?(?:general public licen[cs]e|gpl) ?(?:version |v)?2(?: 0)?
general,gpl         gpl-3.0       (?:gnu )?(?:general public licen[cs]e|gpl) ?(?:version |v)?3(?: 0)?
library,lgpl        lgpl-2.0      (?:gnu )?(?:library general public licen[cs]e|lgpl) ?(?:version |v)?2(?: 0)?
lesser,lgpl         lgpl-2.1      (?:gnu )?(?:lesser general public licen[cs]e|lgpl) ?(?:version |v)?2 1
lesser,lgpl         lgpl-3.0      (?:gnu )?(?:lesser general public licen[cs]e|lgpl) ?(?:version |v)?3(?: 0)?
documentation,gfdl  gfdl-1.2      (?:gnu )?(?:free documentation licen[cs]e|gfdl) ?(?:version |v)?1 2
documentation,gfdl  gfdl-1.3      (?:gnu )?(?:free documentation licen[cs]e|gfdl) ?(?:version |v)?1 3
apache              apache-1.0    apache (?:software )?licen[cs]e ?(?:version |v)?1 0
apache              apache-1.1    apache (?:software )?licen[cs]e ?(?:version |v)?1 1
apache              apache-2.0    apache (?:(?:software )?licen[cs]e ?)?(?:version |v)?2(?: 0)?
mozilla             mpl-1.0       mozilla public licen[cs]e ?(?:version |v)?1 0
mozilla             mpl-1.1       mozilla public licen[cs]e ?(?:version |v)?1 1
mozilla             mpl-2.0       mozilla public licen[cs]e ?(?:version |v)?2(?: 0)?
eclipse             epl-1.0       eclipse public licen[cs]e ?(?:version |v)?1 0
eclipse             epl-2.0       eclipse public licen[cs]e ?(?:version |v)?2 0
development         cddl-1.0      common development and distribution licen[cs]e ?(?:version |v)?1 0
development         cddl-1.1      common development and distribution licen[cs]e ?(?:version |v)?1 1
european            eupl-1.1      european union public licen[cs]e ?(?:version |v)?1 1
european            eupl-1.2      european union public licen[cs]e ?(?:version |v)?1 2
artistic            artistic-1.0  artistic licen[cs]e ?(?:version |v)?1 0
artistic            artistic-2.0  artistic licen[cs]e ?(?:version |v)?2 0
boost               bsl-1.0       boost (?:software )?licen[cs]e ?(?:version |v)?1 0
business            bsl-1.1       business source licen[cs]e ?(?:version |v)?1 1
font                ofl-1.1       (?:sil )?open font licen[cs]e ?(?:version |v)?1 1
software            osl-3.0       open software licen[cs]e ?(?:version |v)?3 0
academic            afl-3.0       academic free licen[cs]e ?(?:version |v)?3 0
latex               lppl-1.3c     latex project public licen[cs]e ?(?:version |v)?1 3c
elastic             elastic-2.0   elastic licen[cs]e ?(?:version |v)?2(?: 0)?
side                sspl-1.0      server side public licen[cs]e ?(?:version |v)?1
database            odbl-1.0      open (?:data commons open )?database licen[cs]e ?(?:version |v)?1 0
attribution         odc-by-1.0    open data commons attribution licen[cs]e ?(?:version |v)?1 0
bsd,freebsd         bsd-2-clause  (?:simplified bsd|free ?bsd|(?:2|two) clause bsd|bsd (?:2|two) clause)(?: licen[cs]e)?
bsd                 bsd-3-clause  (?:(?:new|modified|revised) bsd|(?:3|three) clause bsd|bsd (?:3|three) clause)(?: licen[cs]e)?
bsd                 bsd-4-clause  (?:original bsd|(?:4|four) clause bsd|bsd (?:4|four) clause)(?: licen[cs]e)?
cc,creative         cc-by-nc-nd   (?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s?(?: works)?)(?: \d \d)?
cc,creative         cc-by-nc-sa   (?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)(?: \d \d)?
cc,creative         cc-by-nc      (?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial)(?: \d \d)?
cc,creative         cc-by-nd      (?:cc|creative commons) (?:by|attribution) (?:nd|no ?deriv(?:ative)?s?(?: works)?)(?: \d \d)?
cc,creative         cc-by-sa      (?:cc|creative commons) (?:by|attribution) (?:sa|share ?alike)(?: \d \d)?
cc0,cc,creative     cc0           (?:cc0|cc zero|creative commons zero)(?: 1 0)?(?: universal)?
"""

# Names of licences alone.
NAMES = r"""
gnu                   gpl            gnu general public license
apache                apache         apache license
cc                    cc-by          cc by
mit                   mit            mit license
gnu                   gpl            gnu (?:gpl|public licen[cs]e|general public licence)
lesser,library,lgpl   lgpl           (?:gnu )?(?:lesser|library) general public licen[cs]e|gnu lgpl
affero,agpl           agpl           (?:gnu )?affero general public licen[cs]e|gnu agpl
gnu                   gfdl           gnu free documentation licen[cs]e
apache                apache         apache (?:software licen[cs]e|licence)
creative              cc-by          creative commons attribution
mit,expat             mit            mit licence|expat licen[cs]e
bsd                   bsd            bsd (?:style )?licen[cs]e
isc                   isc            isc licen[cs]e
mozilla               mpl            mozilla public licen[cs]e
eclipse               epl            eclipse public licen[cs]e
distribution          cddl           common development and distribution licen[cs]e
european              eupl           european union public licen[cs]e
artistic              artistic       artistic licen[cs]e
boost                 bsl-1.0        boost (?:software )?licen[cs]e
business              busl           business source licen[cs]e
font                  ofl            open font licen[cs]e
database              odbl           open database licen[cs]e
elastic               elastic        elastic licen[cs]e
side                  sspl           server side public licen[cs]e
zlib                  zlib           zlib(?: libpng)? licen[cs]e
openssl               openssl        openssl licen[cs]e
ruby                  ruby           ruby licen[cs]e
php                   php            php licen[cs]e
itself                perl           (?:same terms as|licen[cs]ed like) perl itself
domain                public-domain  (?:released into|dedicated to|placed in|in) the public domain
proprietary,reserved  proprietary    proprietary licen[cs]e|all rights reserved
"""

# Identifiers of the SPDX list that files state in "SPDX-License-Identifier" tags and package metadata.
IDENTIFIERS = """
0BSD AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-3.0 APL-1.0 APSL-2.0 Apache-1.0 Apache-1.1 Apache-2.0 Artistic-1.0 Artistic-2.0
BSD-1-Clause BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 BUSL-1.1 BlueOak-1.0.0 CAL-1.0 CC-BY-1.0 CC-BY-2.0
CC-BY-2.5 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-3.0
CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CECILL-2.1 CECILL-B CECILL-C CPAL-1.0 CPL-1.0 ECL-2.0 EFL-2.0 EPL-1.0 EPL-2.0
EUPL-1.1 EUPL-1.2 Elastic-2.0 FTL GFDL-1.1 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 HPND ICU IJG IPL-1.0 ISC
LGPL-2.0 LGPL-2.1 LGPL-3.0 LPL-1.02 LPPL-1.3c MIT MIT-0 MPL-1.0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA NPL-1.1
ODC-By-1.0 ODbL-1.0 OFL-1.1 OLDAP-2.8 OSL-2.1 OSL-3.0 OpenSSL PDDL-1.0 PHP-3.01 PSF-2.0 PostgreSQL Python-2.0 QPL-1.0
Ruby SSPL-1.0 SISSL UPL-1.0 Unicode-DFS-2016 Unlicense Vim W3C WTFPL X11 XFree86-1.1 ZPL-2.1 Zend-2.0 Zlib
"""
