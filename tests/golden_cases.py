"""Hand-traced address pairs that reach every branch of the cleaning rules.

The company, department and street names are made up for the tests.
Each tuple is (case, line1, line2, clean_line1, clean_line2); None is a null.
"""

CASES = [
    (1, "NULL", "428 COOPS COURT", "428 COOPS COURT", ""),
    (2, "ACME CORP 123 MAIN ST", "", "123 MAIN ST", ""),
    (3, "DEPT 7 450 OAK AVE", None, "450 OAK AVE", ""),
    (4, "ACME 123 MAIN ST APT 45", "", "123 MAIN ST APT 45", ""),
    (5, "# 100 42ND STREET", "", "100 42ND STREET", ""),
    (6, "ACME 100 42ND STREET", "", "42ND STREET", ""),
    (7, "ACME CORP 500 N MAIN ST", "", "ACME CORP 500 N MAIN ST", ""),
    (8, "ACME PO BOX 77", "", "PO BOX 77", ""),
    (9, "ACME PO BOX 77", "DEPT 9 250 ELM RD", "250 ELM RD", "PO BOX 77"),
    (10, "PO BOX 77", "ACME 250 W ELM RD", "ACME 250 W ELM RD", "PO BOX 77"),
    (11, "123 MAIN ST", "ACME PO BOX 9", "123 MAIN ST", "PO BOX 9"),
    (12, "SUITE 200", "ACME PO BOX 9", "PO BOX 9", ""),
    (13, "SUITE 200", "ACME 88 OAK AVE", "88 OAK AVE", ""),
    (14, "123 MAIN ST", "ACME 88 OAK AVE", "123 MAIN ST", "88 OAK AVE"),
    (15, "123 MAIN ST", "APT 4", "123 MAIN ST", ""),
    (16, "123 MAIN ST APT 4", "123 main st apt 4", "123 MAIN ST APT 4", ""),
    (17, "123 MAIN ST APT 4", "ACME 123 MAIN ST", "123 MAIN ST APT 4", ""),
    (18, "123 MAIN ST ATT BILLING", "", "123 MAIN ST", ""),
    (19, "123 MAIN ST ATTN BILLING", "", "123 MAIN ST ATTN BILLING", ""),
    (20, "MAIN ST 12", "PO BOX 9", "PO BOX 9", ""),
    (21, "HIGHWAY 61", "", "HIGHWAY 61", ""),
    (22, "ACME CORP", "BILLING", "ACME CORP", "BILLING"),
    (23, None, None, "", ""),
    (24, "123 MAIN ST, APT 4", "PO BOX 9", "123 MAIN ST, APT 4", "PO BOX 9"),
    (25, "Dept 7 450 Oak Ave", "", "7 450 Oak Ave", ""),
    (26, "acme po box 77", "", "acme po box 77", ""),
    (27, "ACME P.O. BOX 77", "", "ACME P.O. BOX 77", ""),
    (28, "125 MAIN ST APT 5", "", "5 MAIN ST APT 5", ""),
    (29, "STORE 7 450 OAK ST", "", "7 450 OAK ST", ""),
    (30, "123 MAIN ST PO BOX 9", "", "PO BOX 9", ""),
    (31, "PO BOX 77", "250 ELM RD STE 9", "PO BOX 77", ""),
    (32, "123 MAIN ST", "88 OAK AVE STE 9", "123 MAIN ST", "9"),
    (33, "JOE'S DINER 12 OAK AVE", "", "JOE'S DINER 12 OAK AVE", ""),
    (34, "MAIN ST 12_", "", "12_", ""),
    (35, "MAIN ST 12", "PO BOX 9 ATT BILLING", "PO BOX 9 ATT BILLING", ""),
    (36, "ACME 1 BROADWAY", "APT 4", "ACME 1 BROADWAY", "APT 4"),
    (37, "PO BOX 77", "ACME PO BOX 88", "PO BOX 77", "PO BOX 88"),
    (38, "PO BOX 77", "PO BOX 7", "PO BOX 77", ""),
    (39, "123 MAIN ST", "DEPT 4 PO BOX 9", "123 MAIN ST", ""),
    (40, "PO BOX", "77", "PO BOX", "77"),
    (41, "ACME, INC", "BILLING", "ACME, INC", "BILLING"),
    (42, None, "BILLING", "", "BILLING"),
    (43, "123 MAIN ST", "Acme 123 Main St", "123 MAIN ST", ""),
    (44, "SUITE 200", "ACME 250 W ELM RD", "250 W ELM RD", ""),
    (45, "NULL", "NULL", "NULL", "NULL"),
    (46, "123 MAIN ST APT 4B", "123 main st apt 4b", "123 MAIN ST APT 4B", ""),
]

# Legacy layout values that differ from the cleaned pair: a comma in line 1
# moves its tail into addrLine2 and pushes line 2 out.
LEGACY_SPLITS = {
    24: ("123 MAIN ST, APT 4,PO BOX 9", "123 MAIN ST", " APT 4"),
    41: ("ACME, INC,BILLING", "ACME", " INC"),
}

# Rules that decide each case, for the audit test: (step_b, step_c).
STEPS = {
    1: ("R7a", "none"), 2: ("R7a", "none"), 3: ("R7a", "none"), 4: ("R7b", "none"),
    5: ("R6", "none"), 6: ("R7a", "none"), 7: ("R5", "none"), 8: ("R4", "none"),
    9: ("R3b", "none"), 10: ("R3a", "none"), 11: ("R7a", "R8"), 12: ("none", "R8"),
    13: ("none", "R9"), 14: ("R7a", "R9"), 15: ("R7a", "none"), 16: ("R7b", "none"),
    17: ("R7b", "R9"), 18: ("R7a", "none"), 20: ("R7b", "R8"), 21: ("R6", "none"),
    30: ("R4", "none"), 31: ("R3b", "none"), 35: ("R7b", "R8"), 37: ("R4", "R8"),
    38: ("R4", "R8"), 44: ("none", "R9"),
}
