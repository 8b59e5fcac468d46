"""Licence names and notice templates that the licence scan looks for.

A template is plain wording with two kinds of markup: ``[...]`` may be absent,
and ``{n}`` stands for up to ``n`` words of any kind. Everything else must stand
in the text word for word.
"""

#: Phrases that name a licence, and the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that grant a licence without its text, by label.
NOTICES = {
    "apache-2.0": [
        "licensed under the apache license version 2.0",
        """licensed under the apache license version 2.0 the license you may not use this file except in compliance
        with the license [you may obtain a copy of the license at {8}] unless required by applicable law or agreed to in
        writing software distributed under the license is distributed on an as is basis without warranties or conditions
        of any kind either express or implied""",
    ],
    "cc-by-4.0": ["licensed under [a] [the] [creative commons attribution] cc by 4.0 [international] [license]"],
    "cc-by-nc-4.0": ["licensed under [a] [the] [creative commons attribution noncommercial] cc by nc 4.0 [international] [license]"],
    "cc-by-sa-4.0": ["licensed under [a] [the] [creative commons attribution sharealike] cc by sa 4.0 [international] [license]"],
    "gpl-2.0": ["licensed under the gnu general public license [as published by the free software foundation] version 2"],
    "gpl-3.0": [
        "licensed under the gnu general public license [as published by the free software foundation] version 3",
        """this program is free software you can redistribute it and or modify it under the terms of the gnu general
        public license as published by the free software foundation either version 3 of the license or [at your option]
        any later version""",
    ],
    "mit": ["released under the mit license"],
}

_MIT = """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
    documentation files the software to deal in the software without restriction including without limitation the
    rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
    persons to whom the software is furnished to do so subject to the following conditions the above copyright notice
    and this permission notice [including the next paragraph] shall be included in all copies or substantial portions
    of the software the software is provided as is without warranty of any kind express or implied including but not
    limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall
    {12} be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising
    from out of or in connection with the software or the use or other dealings in the software"""

#: Whole licences by label, from the grant to the last word on liability.
TEXTS = {
    "isc": [
        """permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies the software is
        provided as is and {12} disclaims all warranties with regard to this software including all implied warranties of
        merchantability and fitness in no event shall {12} be liable for any special direct indirect or consequential
        damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract
        negligence or other tortious action arising out of or in connection with the use or performance of this software"""
    ],
    "mit": [_MIT, _MIT.replace("noninfringement", "non infringement")],
    "bsd": [
        """redistribution and use in source and binary forms with or without modification are permitted provided that the
        following conditions are met [1] redistributions of source code must retain the above copyright notice this list
        of conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright
        notice this list of conditions and the following disclaimer in the documentation and or other materials provided
        with the distribution [[3] neither the name of {12} nor the names of [its] contributors may be used to endorse or
        promote products derived from this software without specific prior written permission] [[3] the name of {12} may
        not be used to endorse or promote products derived from this software without specific prior written permission]
        this software is provided by {12} as is and any express or implied warranties including but not limited to the
        implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {12}
        be liable for any direct indirect incidental special exemplary or consequential damages including but not limited
        to procurement of substitute goods or services loss of use data or profits or business interruption however caused
        and on any theory of liability whether in contract strict liability or tort including negligence or otherwise
        arising in any way out of the use of this software even if advised of the possibility of such damage"""
    ],
}
