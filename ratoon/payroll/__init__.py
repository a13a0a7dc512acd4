"""Monthly payroll, social insurance contributions, and audit checks for both.

An *item* is one payslip of a *member* for a *periode* (yyyy-MM). The source data uses Indonesian terms: *upah*
wage, *rapel* back pay, *premi* premium, *hk* working days, *potongan* deduction, *mangkir* absence, *pinjaman*
loan, *pph21* income tax, *thp* take-home pay, *afdeling* work location and *BPJS* social insurance.
"""
